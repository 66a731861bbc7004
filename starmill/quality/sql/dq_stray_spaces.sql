-- uses: silver_crm_cust_info, silver_crm_prd_info, silver_erp_px_cat_g1v2
WITH watched (layer, column_name, found_value) AS (
    SELECT 'bronze', 'cst_key', cst_key FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'prd_nm', prd_nm FROM crm_prd_info
    UNION ALL SELECT 'bronze', 'cat', cat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'bronze', 'subcat', subcat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'bronze', 'maintenance', maintenance FROM erp_px_cat_g1v2
    UNION ALL SELECT 'silver', 'cst_key', cst_key FROM silver_crm_cust_info
    UNION ALL SELECT 'silver', 'prd_nm', prd_nm FROM silver_crm_prd_info
    UNION ALL SELECT 'silver', 'cat', cat FROM silver_erp_px_cat_g1v2
    UNION ALL SELECT 'silver', 'subcat', subcat FROM silver_erp_px_cat_g1v2
    UNION ALL SELECT 'silver', 'maintenance', maintenance FROM silver_erp_px_cat_g1v2
)
SELECT *, count(*) AS row_count FROM watched WHERE regexp_matches(found_value, '^ +[^ ]') GROUP BY ALL
