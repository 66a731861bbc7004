-- uses: fact_sales
WITH purchases AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_key))::DATE AS cohort_month
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_key) AS active_customers,
    count(DISTINCT customer_key) / cohort_size AS retention,
    coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
