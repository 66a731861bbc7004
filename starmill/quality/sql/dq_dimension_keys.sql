-- uses: dim_customers, dim_products
WITH dimension_keys (column_name, key_value) AS (
    SELECT 'customer_key', customer_key::VARCHAR FROM dim_customers
    UNION ALL SELECT 'customer_id', customer_id::VARCHAR FROM dim_customers
    UNION ALL SELECT 'product_key', product_key::VARCHAR FROM dim_products
    UNION ALL SELECT 'product_number', upper(rtrim(product_number, ' ')) FROM dim_products
)
SELECT *, count(*) AS duplicate_count FROM dimension_keys GROUP BY ALL HAVING count(key_value) > 1
