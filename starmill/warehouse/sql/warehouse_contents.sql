-- uses: publish_gold
-- The rows and revenue of all seventeen tables of a warehouse built from the raw tables.
SELECT 'gold' AS layer, object_name, row_count, total_sales FROM publish_gold
UNION ALL SELECT 'bronze', 'crm_cust_info', count(*), NULL FROM crm_cust_info
UNION ALL SELECT 'bronze', 'crm_prd_info', count(*), NULL FROM crm_prd_info
UNION ALL SELECT 'bronze', 'crm_sales_details', count(*), sum(sls_sales)::BIGINT FROM crm_sales_details
UNION ALL SELECT 'bronze', 'erp_cust_az12', count(*), NULL FROM erp_cust_az12
UNION ALL SELECT 'bronze', 'erp_loc_a101', count(*), NULL FROM erp_loc_a101
UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', count(*), NULL FROM erp_px_cat_g1v2
UNION ALL SELECT 'silver', 'crm_cust_info', count(*), NULL FROM silver_crm_cust_info
UNION ALL SELECT 'silver', 'crm_prd_info', count(*), NULL FROM silver_crm_prd_info
UNION ALL SELECT 'silver', 'crm_sales_details', count(*), sum(sls_sales)::BIGINT FROM silver_crm_sales_details
UNION ALL SELECT 'silver', 'erp_cust_az12', count(*), NULL FROM silver_erp_cust_az12
UNION ALL SELECT 'silver', 'erp_loc_a101', count(*), NULL FROM silver_erp_loc_a101
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', count(*), NULL FROM silver_erp_px_cat_g1v2
