WITH dates AS (
    FROM (SELECT sls_order_dt, sls_ship_dt, sls_due_dt FROM crm_sales_details)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
), cells (column_name, raw, other_defect, is_repairable) AS (
    SELECT
        column_name,
        raw,
        if(length(raw::VARCHAR) <> 8 OR try_strptime(raw::VARCHAR, '%Y%m%d') IS NULL, 'invalid', NULL),
        false
    FROM dates
    UNION ALL
    SELECT
        'sls_sales',
        sls_sales,
        if(sls_sales <> sls_quantity * abs(sls_price::BIGINT), 'mismatch', NULL),
        sls_quantity * sls_price::BIGINT > 0
    FROM crm_sales_details
    UNION ALL
    SELECT 'sls_quantity', sls_quantity, NULL, false FROM crm_sales_details
    UNION ALL
    SELECT 'sls_price', sls_price, NULL, sls_price < 0 OR sls_sales::BIGINT // nullif(sls_quantity, 0) > 0
    FROM crm_sales_details
)
SELECT
    column_name,
    CASE WHEN raw IS NULL THEN 'missing' WHEN raw = 0 THEN 'zero' WHEN raw < 0 THEN 'negative'
        ELSE other_defect END AS defect,
    count(*) AS line_count,
    count(*) FILTER (is_repairable) AS repaired_lines
FROM cells
WHERE defect IS NOT NULL
GROUP BY ALL
