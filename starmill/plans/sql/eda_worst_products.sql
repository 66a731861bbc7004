-- uses: described_sales
WITH revenue AS (
    SELECT product_name, sum(sales_amount)::BIGINT AS total_revenue FROM described_sales GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY total_revenue NULLS FIRST, product_name NULLS FIRST) AS rank_products
FROM revenue
QUALIFY rank_products <= 5
ORDER BY rank_products
