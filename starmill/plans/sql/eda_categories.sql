-- uses: dim_products
SELECT category, subcategory FROM dim_products GROUP BY ALL ORDER BY ALL NULLS FIRST
