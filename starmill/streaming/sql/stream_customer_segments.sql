-- uses: silver_crm_sales_details
SELECT
    sls_cust_id AS customer_id,
    count(*) AS line_count,
    sum(sls_sales)::BIGINT AS total_sales,
    min(sls_order_dt) AS first_order_date,
    max(sls_order_dt) AS last_order_date,
    date_diff('month', first_order_date, last_order_date)::INTEGER AS lifespan,
    if(lifespan < 12 OR total_sales IS NULL, 'New', if(total_sales > 5000, 'VIP', 'Regular'))
        AS customer_segments
FROM silver_crm_sales_details
WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
GROUP BY sls_cust_id
