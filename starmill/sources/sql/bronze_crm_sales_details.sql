-- uses: validated_lines
SELECT
    nullif(fields[1], '') AS sls_ord_num,
    nullif(fields[2], '') AS sls_prd_key,
    try_cast(nullif(fields[3], '') AS BIGINT) AS sls_cust_id,
    try_cast(nullif(fields[4], '') AS INTEGER) AS sls_order_dt,
    try_cast(nullif(fields[5], '') AS INTEGER) AS sls_ship_dt,
    try_cast(nullif(fields[6], '') AS INTEGER) AS sls_due_dt,
    try_cast(nullif(fields[7], '') AS INTEGER) AS sls_sales,
    try_cast(nullif(fields[8], '') AS INTEGER) AS sls_quantity,
    try_cast(nullif(fields[9], '') AS INTEGER) AS sls_price
FROM validated_lines
WHERE feed = 'crm_sales_details' AND reason IS NULL
