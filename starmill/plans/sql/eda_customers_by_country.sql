-- uses: dim_customers
SELECT country, count(*) AS total_customers
FROM dim_customers
GROUP BY ALL
ORDER BY total_customers DESC NULLS LAST
