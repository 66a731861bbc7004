-- uses: silver_crm_cust_info, silver_crm_prd_info, silver_crm_sales_details
-- uses: silver_erp_cust_az12, silver_erp_loc_a101, silver_erp_px_cat_g1v2
WITH measured (table_name, bronze_rows, silver_rows, null_cells) AS (
    SELECT 'crm_cust_info', (SELECT count(*) FROM crm_cust_info), count(*),
        sum(7 - list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))))
    FROM silver_crm_cust_info
    UNION ALL
    SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), count(*),
        sum(8 - list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))))
    FROM silver_crm_prd_info
    UNION ALL
    SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), count(*),
        sum(9 - list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))))
    FROM silver_crm_sales_details
    UNION ALL
    SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), count(*),
        sum(3 - list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))))
    FROM silver_erp_cust_az12
    UNION ALL
    SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), count(*),
        sum(2 - list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))))
    FROM silver_erp_loc_a101
    UNION ALL
    SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), count(*),
        sum(4 - list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))))
    FROM silver_erp_px_cat_g1v2
)
SELECT
    table_name, bronze_rows, silver_rows,
    if(table_name = 'crm_prd_info', 0, silver_rows) AS stamped_rows,
    coalesce(null_cells, 0)::BIGINT AS null_cells
FROM measured
