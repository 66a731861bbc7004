-- uses: silver_crm_cust_info
SELECT cst_key FROM silver_crm_cust_info WHERE regexp_matches(cst_key, '^ +[^ ]')
