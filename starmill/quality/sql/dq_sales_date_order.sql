-- uses: silver_crm_sales_details
SELECT * FROM silver_crm_sales_details WHERE least(sls_ship_dt, sls_due_dt) < sls_order_dt
