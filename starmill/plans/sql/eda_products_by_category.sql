-- uses: dim_products
SELECT category, count(*) AS total_products
FROM dim_products
GROUP BY ALL
ORDER BY total_products DESC NULLS LAST
