SELECT
    if(length(rtrim(cid, ' ')) > 10, cid[4:], cid) AS cid,
    if(bdate BETWEEN DATE '1925-01-01' AND DATE '2025-04-01', bdate, NULL) AS bdate,
    coalesce(
        MAP {'m': 'Male', 'male': 'Male', 'f': 'Female', 'female': 'Female'}[lower(trim(gen, ' '))],
        'unknown'
    ) AS gen
FROM erp_cust_az12
