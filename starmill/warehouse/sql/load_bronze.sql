-- uses: bronze_crm_cust_info, bronze_crm_prd_info, bronze_crm_sales_details
-- uses: bronze_erp_cust_az12, bronze_erp_loc_a101, bronze_erp_px_cat_g1v2, bronze_rejected_lines
WITH loaded (table_name, loaded_rows) AS (
    VALUES
        ('crm_cust_info', (SELECT count(*) FROM bronze_crm_cust_info)),
        ('crm_prd_info', (SELECT count(*) FROM bronze_crm_prd_info)),
        ('crm_sales_details', (SELECT count(*) FROM bronze_crm_sales_details)),
        ('erp_cust_az12', (SELECT count(*) FROM bronze_erp_cust_az12)),
        ('erp_loc_a101', (SELECT count(*) FROM bronze_erp_loc_a101)),
        ('erp_px_cat_g1v2', (SELECT count(*) FROM bronze_erp_px_cat_g1v2))
)
SELECT
    table_name,
    (SELECT count(DISTINCT file_name) FROM source_csv_lines WHERE feed = table_name) AS file_count,
    loaded_rows,
    (SELECT count(*) FROM bronze_rejected_lines WHERE feed = table_name) AS rejected_lines,
    (SELECT count(*) FROM source_csv_lines WHERE feed = table_name)
        - (SELECT count(*) FROM validated_lines WHERE feed = table_name) AS skipped_lines
FROM loaded
