-- uses: fact_sales
WITH totals AS (
    SELECT
        customer_key,
        max(order_date) AS last_order_date,
        count(DISTINCT order_number) AS order_count,
        coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM totals
