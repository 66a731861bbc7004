-- uses: silver_crm_cust_info, silver_crm_prd_info
-- uses: silver_erp_cust_az12, silver_erp_loc_a101, silver_erp_px_cat_g1v2
WITH sides (link_name, side, link_key) AS (
    SELECT 'demographics', 'crm', cst_key FROM silver_crm_cust_info
    UNION ALL SELECT 'demographics', 'erp', cid FROM silver_erp_cust_az12
    UNION ALL SELECT 'location', 'crm', cst_key FROM silver_crm_cust_info
    UNION ALL SELECT 'location', 'erp', cid FROM silver_erp_loc_a101
    UNION ALL SELECT 'category', 'crm', cat_id FROM silver_crm_prd_info
    UNION ALL SELECT 'category', 'erp', id FROM silver_erp_px_cat_g1v2
), counted AS (
    SELECT
        link_name,
        upper(rtrim(link_key, ' ')) AS match_key,
        count(*) FILTER (side = 'crm') AS crm_rows,
        count(*) FILTER (side = 'erp') AS erp_rows
    FROM sides
    WHERE link_key IS NOT NULL
    GROUP BY ALL
)
SELECT
    link_name,
    match_key,
    CASE WHEN erp_rows = 0 THEN 'crm_only' WHEN crm_rows = 0 THEN 'erp_only' ELSE 'erp_repeated' END AS problem,
    crm_rows,
    erp_rows
FROM counted
WHERE erp_rows <> 1 OR crm_rows = 0
