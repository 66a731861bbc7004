SELECT
    replace(cid, '-', '') AS cid,
    coalesce(
        MAP {'us': 'United States', 'usa': 'United States', 'de': 'Germany', 'germany': 'Germany'}[
            lower(trim(cntry, ' '))
        ],
        nullif(trim(cntry, ' '), ''),
        'unknown'
    ) AS cntry
FROM erp_loc_a101
