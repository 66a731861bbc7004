SELECT *, 0::BIGINT AS rows_after
FROM (
    VALUES
        ('bronze', 'crm_cust_info', 7, (SELECT count(*) FROM crm_cust_info)),
        ('bronze', 'crm_prd_info', 7, (SELECT count(*) FROM crm_prd_info)),
        ('bronze', 'crm_sales_details', 9, (SELECT count(*) FROM crm_sales_details)),
        ('bronze', 'erp_cust_az12', 3, (SELECT count(*) FROM erp_cust_az12)),
        ('bronze', 'erp_loc_a101', 2, (SELECT count(*) FROM erp_loc_a101)),
        ('bronze', 'erp_px_cat_g1v2', 4, (SELECT count(*) FROM erp_px_cat_g1v2)),
        ('silver', 'crm_cust_info', 8, 0),
        ('silver', 'crm_prd_info', 8, 0),
        ('silver', 'crm_sales_details', 10, 0),
        ('silver', 'erp_cust_az12', 4, 0),
        ('silver', 'erp_loc_a101', 3, 0),
        ('silver', 'erp_px_cat_g1v2', 5, 0)
) AS recreated (layer, table_name, column_count, rows_before)
