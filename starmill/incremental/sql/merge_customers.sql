-- uses: silver_crm_cust_info, delivered_silver_crm_cust_info
WITH accepted AS (
    SELECT incoming.*, if(kept.cst_id IS NULL, 'inserted', 'updated') AS change_type
    FROM (FROM delivered_silver_crm_cust_info EXCEPT FROM silver_crm_cust_info) AS incoming
    LEFT JOIN silver_crm_cust_info AS kept ON kept.cst_id = incoming.cst_id
    WHERE coalesce(incoming.cst_create_date, DATE '-infinity') >= coalesce(kept.cst_create_date, DATE '-infinity')
)
SELECT * FROM accepted
UNION ALL
SELECT *, 'unchanged' FROM silver_crm_cust_info ANTI JOIN accepted USING (cst_id)
