WITH declared (table_name, column_name, column_type) AS (
    SELECT 'crm_cust_info', column_name, column_type FROM (DESCRIBE crm_cust_info)
    UNION ALL SELECT 'crm_prd_info', column_name, column_type FROM (DESCRIBE crm_prd_info)
    UNION ALL SELECT 'crm_sales_details', column_name, column_type FROM (DESCRIBE crm_sales_details)
    UNION ALL SELECT 'erp_cust_az12', column_name, column_type FROM (DESCRIBE erp_cust_az12)
    UNION ALL SELECT 'erp_loc_a101', column_name, column_type FROM (DESCRIBE erp_loc_a101)
    UNION ALL SELECT 'erp_px_cat_g1v2', column_name, column_type FROM (DESCRIBE erp_px_cat_g1v2)
), cells (table_name, column_name, cell) AS (
    SELECT 'crm_cust_info', name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_cust_info) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'crm_prd_info', name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_prd_info) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'crm_sales_details', name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_sales_details) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_cust_az12', name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_cust_az12) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_loc_a101', name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_loc_a101) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'erp_px_cat_g1v2', name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_px_cat_g1v2) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(cells.table_name) AS row_count,
    count(cells.table_name) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    if(column_type = 'VARCHAR', count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
    if(column_type = 'VARCHAR', count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)), NULL) AS padded_count,
    if(column_type = 'VARCHAR', max(length(cell)), NULL)::INTEGER AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
