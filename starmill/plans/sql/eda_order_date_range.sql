-- uses: silver_crm_sales_details
SELECT *, date_diff('month', first_order_date, last_order_date)::INTEGER AS order_range_months
FROM (
    SELECT min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
    FROM silver_crm_sales_details
)
