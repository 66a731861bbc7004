-- uses: described_sales
WITH revenue AS (
    SELECT country, product_key, product_name, coalesce(sum(sales_amount), 0)::BIGINT AS total_revenue
    FROM described_sales
    WHERE product_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    country,
    (row_number() OVER (PARTITION BY country ORDER BY total_revenue DESC, product_key))::INTEGER AS revenue_rank,
    product_key, product_name, total_revenue
FROM revenue
QUALIFY revenue_rank <= 5
