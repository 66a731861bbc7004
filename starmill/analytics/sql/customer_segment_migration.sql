-- uses: fact_sales
WITH monthly AS (
    SELECT customer_key, date_trunc('month', order_date)::DATE AS snapshot_month,
        sum(sales_amount) AS sales, max(order_date) AS last_order
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date < DATE '2025-04-01'
    GROUP BY ALL
), calendar AS (
    SELECT customer_key,
        unnest(generate_series(min(snapshot_month), DATE '2025-03-01', INTERVAL 1 MONTH))::DATE AS snapshot_month
    FROM monthly
    GROUP BY customer_key
), segments AS (
    SELECT customer_key, snapshot_month, sales,
        CASE
            WHEN date_diff('month', min(snapshot_month) OVER so_far, max(last_order) OVER so_far) < 12 THEN 'New'
            WHEN sum(sales) OVER so_far > 5000 THEN 'VIP'
            WHEN sum(sales) OVER so_far <= 5000 THEN 'Regular'
            ELSE 'New'
        END AS to_segment
    FROM calendar LEFT JOIN monthly USING (customer_key, snapshot_month)
    WINDOW so_far AS (PARTITION BY customer_key ORDER BY snapshot_month)
)
SELECT snapshot_month, from_segment, to_segment,
    count(*) AS total_customers, coalesce(sum(sales), 0)::BIGINT AS month_sales
FROM (SELECT *, lag(to_segment) OVER (PARTITION BY customer_key ORDER BY snapshot_month) AS from_segment FROM segments)
GROUP BY ALL
