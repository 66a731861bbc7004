-- uses: validated_lines
WITH typed AS (
    SELECT
        file_name,
        line_no,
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
)
SELECT * REPLACE (
    if(sls_order_dt BETWEEN 10000000 AND 99999999, try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE, NULL)
        AS sls_order_dt,
    if(sls_ship_dt BETWEEN 10000000 AND 99999999, try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE, NULL)
        AS sls_ship_dt,
    if(sls_due_dt BETWEEN 10000000 AND 99999999, try_strptime(sls_due_dt::VARCHAR, '%Y%m%d')::DATE, NULL)
        AS sls_due_dt,
    if(
        sls_sales > 0 AND (sls_sales = sls_quantity * abs(sls_price::BIGINT)) IS NOT FALSE,
        sls_sales,
        sls_quantity * sls_price::BIGINT
    ) AS sls_sales,
    if(sls_price <> 0, abs(sls_price::BIGINT), sls_sales::BIGINT // nullif(sls_quantity, 0)) AS sls_price
)
FROM typed
