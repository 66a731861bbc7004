-- uses: validated_lines
SELECT
    try_cast(nullif(fields[1], '') AS BIGINT) AS cst_id,
    nullif(fields[2], '') AS cst_key,
    nullif(fields[3], '') AS cst_firstname,
    nullif(fields[4], '') AS cst_lastname,
    nullif(fields[5], '') AS cst_marital_status,
    nullif(fields[6], '') AS cst_gndr,
    try_cast(nullif(fields[7], '') AS DATE) AS cst_create_date
FROM validated_lines
WHERE feed = 'crm_cust_info' AND reason IS NULL
