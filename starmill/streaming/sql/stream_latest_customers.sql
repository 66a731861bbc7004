-- uses: silver_crm_cust_info
SELECT *
FROM silver_crm_cust_info
JOIN (SELECT cst_id, count(*) AS records_seen FROM crm_cust_info GROUP BY ALL) USING (cst_id)
