-- uses: validated_lines
SELECT
    nullif(fields[1], '') AS id,
    nullif(fields[2], '') AS cat,
    nullif(fields[3], '') AS subcat,
    nullif(fields[4], '') AS maintenance
FROM validated_lines
WHERE feed = 'erp_px_cat_g1v2' AND reason IS NULL
