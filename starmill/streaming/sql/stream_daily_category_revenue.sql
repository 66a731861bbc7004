-- uses: silver_crm_sales_details, dim_products
SELECT
    sls_order_dt AS order_date,
    category,
    count(*) AS line_count,
    coalesce(sum(sls_sales), 0)::BIGINT AS total_revenue,
    coalesce(sum(sls_quantity), 0)::BIGINT AS total_quantity
FROM silver_crm_sales_details
LEFT JOIN dim_products ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(product_number, ' '))
WHERE sls_order_dt IS NOT NULL
GROUP BY ALL
