-- uses: validated_lines
SELECT
    nullif(fields[1], '') AS cid,
    try_cast(nullif(fields[2], '') AS DATE) AS bdate,
    nullif(fields[3], '') AS gen
FROM validated_lines
WHERE feed = 'erp_cust_az12' AND reason IS NULL
