-- uses: fact_sales, dim_customers
WITH totals AS (
    SELECT
        customer_key,
        count(order_number) AS total_orders,
        sum(sales_amount)::BIGINT AS total_sales,
        sum(quantity)::BIGINT AS total_quantity,
        count(product_key) AS total_products,
        max(order_date) AS last_order_date,
        date_diff('month', min(order_date), max(order_date))::INTEGER AS lifespan
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_key,
    customer_number,
    coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
    (2025 - year(birthdate))::INTEGER AS age,
    if(age < 20, 'under 20', coalesce(MAP {2: '20-29', 3: '30-39', 4: '40-49'}[age // 10], 'above 50'))
        AS age_groups,
    if(lifespan < 12 OR total_sales IS NULL, 'New', if(total_sales > 5000, 'VIP', 'Regular'))
        AS customer_segments,
    date_diff('month', last_order_date, DATE '2025-04-01')::INTEGER AS recency,
    totals.* EXCLUDE (customer_key),
    if(total_orders > 0, total_sales // total_orders, 0) AS avg_order_value,
    total_sales // greatest(lifespan, 1) AS avg_monthly_spend
FROM totals LEFT JOIN dim_customers USING (customer_key)
