-- uses: silver_crm_sales_details, dim_customers, dim_products
WITH line_keys (column_name, key_value, amount) AS (
    SELECT 'sls_cust_id', sls_cust_id::VARCHAR, sls_sales FROM silver_crm_sales_details
    UNION ALL SELECT 'sls_prd_key', upper(rtrim(sls_prd_key, ' ')), sls_sales FROM silver_crm_sales_details
), known (of_column, known_key) AS (
    SELECT 'sls_cust_id', customer_id::VARCHAR FROM dim_customers
    UNION SELECT 'sls_prd_key', upper(rtrim(product_number, ' ')) FROM dim_products
)
SELECT
    column_name,
    key_value,
    count(*) AS line_count,
    coalesce(sum(amount), 0)::BIGINT AS revenue,
    EXISTS (FROM known WHERE of_column = column_name AND known_key = ltrim(key_value, ' ')) AS is_only_padded
FROM line_keys
WHERE NOT EXISTS (FROM known WHERE of_column = column_name AND known_key = key_value)
GROUP BY column_name, key_value
