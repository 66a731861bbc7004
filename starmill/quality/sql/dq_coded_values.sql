-- uses: silver_crm_cust_info, silver_crm_prd_info
-- uses: silver_erp_cust_az12, silver_erp_loc_a101, silver_erp_px_cat_g1v2
WITH coded (column_name, found_value) AS (
    SELECT 'cst_marital_status', cst_marital_status FROM silver_crm_cust_info
    UNION ALL SELECT 'prd_line', prd_line FROM silver_crm_prd_info
    UNION ALL SELECT 'gen', gen FROM silver_erp_cust_az12
    UNION ALL SELECT 'cntry', cntry FROM silver_erp_loc_a101
    UNION ALL SELECT 'maintenance', maintenance FROM silver_erp_px_cat_g1v2
)
SELECT *, count(*) AS row_count FROM coded GROUP BY ALL
