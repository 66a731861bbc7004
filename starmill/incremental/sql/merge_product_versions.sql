-- uses: bronze_crm_prd_info
WITH merged AS (
    SELECT *, true AS is_delivered FROM bronze_crm_prd_info WHERE prd_id IS NOT NULL
    UNION ALL
    SELECT *, false FROM crm_prd_info ANTI JOIN bronze_crm_prd_info USING (prd_id)
)
SELECT
    prd_id,
    replace(raw.prd_key[1:5], '-', '_') AS cat_id,
    raw.prd_key[7:] AS prd_key,
    trim(raw.prd_nm, ' ') AS prd_nm,
    coalesce(raw.prd_cost, 0) AS prd_cost,
    coalesce(
        MAP {'m': 'Mountain', 'r': 'Road', 's': 'Other sales', 't': 'Touring'}[lower(trim(raw.prd_line, ' '))],
        'unknown'
    ) AS prd_line,
    raw.prd_start_dt::DATE AS prd_start_dt,
    lead(raw.prd_start_dt::DATE) OVER versions - 1 AS prd_end_dt,
    is_delivered
FROM merged AS raw
WINDOW versions AS (
    PARTITION BY upper(rtrim(raw.prd_key, ' '))
    ORDER BY raw.prd_start_dt NULLS FIRST, raw.prd_id NULLS FIRST, raw.prd_key NULLS FIRST,
        raw.prd_nm NULLS FIRST, raw.prd_cost NULLS FIRST, raw.prd_line NULLS FIRST,
        raw.prd_end_dt NULLS FIRST
)
