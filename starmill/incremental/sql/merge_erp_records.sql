-- uses: silver_erp_cust_az12, silver_erp_loc_a101, silver_erp_px_cat_g1v2
-- uses: delivered_silver_erp_cust_az12, delivered_silver_erp_loc_a101, delivered_silver_erp_px_cat_g1v2
WITH records AS (
    SELECT 'erp_cust_az12' AS table_name, * RENAME (cid AS record_id), false AS is_delivered FROM silver_erp_cust_az12
    UNION ALL BY NAME
    SELECT 'erp_cust_az12' AS table_name, * RENAME (cid AS record_id), true AS is_delivered FROM delivered_silver_erp_cust_az12
    UNION ALL BY NAME
    SELECT 'erp_loc_a101' AS table_name, * RENAME (cid AS record_id), false AS is_delivered FROM silver_erp_loc_a101
    UNION ALL BY NAME
    SELECT 'erp_loc_a101' AS table_name, * RENAME (cid AS record_id), true AS is_delivered FROM delivered_silver_erp_loc_a101
    UNION ALL BY NAME
    SELECT 'erp_px_cat_g1v2' AS table_name, * RENAME (id AS record_id), false AS is_delivered FROM silver_erp_px_cat_g1v2
    UNION ALL BY NAME
    SELECT 'erp_px_cat_g1v2' AS table_name, * RENAME (id AS record_id), true AS is_delivered FROM delivered_silver_erp_px_cat_g1v2
)
SELECT table_name, record_id, bdate, gen, cntry, cat, subcat, maintenance, is_delivered
FROM records
WHERE record_id IS NOT NULL OR NOT is_delivered
QUALIFY is_delivered = bool_or(is_delivered) OVER (PARTITION BY table_name, upper(rtrim(record_id, ' ')))
