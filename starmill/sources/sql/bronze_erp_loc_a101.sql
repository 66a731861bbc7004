-- uses: validated_lines
SELECT
    nullif(fields[1], '') AS cid,
    nullif(fields[2], '') AS cntry
FROM validated_lines
WHERE feed = 'erp_loc_a101' AND reason IS NULL
