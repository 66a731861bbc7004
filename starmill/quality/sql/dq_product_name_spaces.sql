-- uses: silver_crm_prd_info
SELECT prd_nm FROM silver_crm_prd_info WHERE regexp_matches(prd_nm, '^ +[^ ]')
