-- uses: silver_crm_prd_info
SELECT prd_id, count(*) AS duplicate_count FROM silver_crm_prd_info GROUP BY ALL HAVING count(prd_id) <> 1
