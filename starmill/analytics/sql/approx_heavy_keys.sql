WITH line_keys (column_name, key_value) AS (
    SELECT 'sls_cust_id', sls_cust_id::VARCHAR FROM crm_sales_details
    UNION ALL SELECT 'sls_prd_key', upper(rtrim(sls_prd_key, ' ')) FROM crm_sales_details
)
SELECT *, count(*) AS estimated_lines
FROM line_keys
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM crm_sales_details)
