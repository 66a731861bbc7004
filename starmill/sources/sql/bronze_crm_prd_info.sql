-- uses: validated_lines
SELECT
    try_cast(nullif(fields[1], '') AS BIGINT) AS prd_id,
    nullif(fields[2], '') AS prd_key,
    nullif(fields[3], '') AS prd_nm,
    try_cast(nullif(fields[4], '') AS INTEGER) AS prd_cost,
    nullif(fields[5], '') AS prd_line,
    try_cast(nullif(fields[6], '') AS TIMESTAMP) AS prd_start_dt,
    try_cast(nullif(fields[7], '') AS TIMESTAMP) AS prd_end_dt
FROM validated_lines
WHERE feed = 'crm_prd_info' AND reason IS NULL
