-- uses: report_products
WITH ranked AS (
    SELECT
        product_key, total_sales,
        row_number() OVER best_first AS revenue_rank,
        sum(total_sales) OVER best_first AS running,
        sum(total_sales) OVER () AS revenue
    FROM report_products
    WHERE product_key IS NOT NULL AND total_sales > 0
    WINDOW best_first AS (ORDER BY total_sales DESC, product_key)
)
SELECT
    product_key, total_sales, revenue_rank,
    running / revenue AS cumulative_share,
    CASE
        WHEN 100 * (running - total_sales) < 80 * revenue THEN 'A'
        WHEN 100 * (running - total_sales) < 95 * revenue THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM ranked
