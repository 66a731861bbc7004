-- uses: fact_sales
WITH monthly AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
        coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
        count(DISTINCT order_number) AS total_orders,
        count(DISTINCT customer_key) AS total_customers
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    (sum(this.total_sales) OVER (ORDER BY this.order_month))::BIGINT AS running_sales,
    month_before.total_sales AS prior_month_sales,
    year_before.total_sales AS prior_year_sales
FROM monthly AS this
LEFT JOIN monthly AS month_before ON month_before.order_month = this.order_month - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_before ON year_before.order_month = this.order_month - INTERVAL 12 MONTH
