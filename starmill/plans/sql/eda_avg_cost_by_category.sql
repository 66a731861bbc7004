-- uses: dim_products
SELECT category, (sum(cost) // count(*))::BIGINT AS avg_cost
FROM dim_products
GROUP BY ALL
ORDER BY avg_cost DESC NULLS LAST
