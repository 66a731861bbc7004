-- uses: silver_crm_sales_details, delivered_silver_crm_sales_details
SELECT *, true AS is_delivered FROM delivered_silver_crm_sales_details WHERE sls_ord_num IS NOT NULL
UNION ALL
SELECT *, false
FROM silver_crm_sales_details AS kept
ANTI JOIN delivered_silver_crm_sales_details AS incoming
    ON upper(rtrim(kept.sls_ord_num, ' ')) = upper(rtrim(incoming.sls_ord_num, ' '))
