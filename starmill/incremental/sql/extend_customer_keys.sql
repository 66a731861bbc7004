-- uses: bronze_crm_cust_info
WITH ids AS (
    SELECT cst_id, bool_and(is_delivered) AS is_new
    FROM (
        SELECT cst_id, false AS is_delivered FROM crm_cust_info
        UNION ALL SELECT cst_id, true FROM bronze_crm_cust_info
    )
    WHERE cst_id IS NOT NULL
    GROUP BY ALL
)
SELECT cst_id, row_number() OVER (ORDER BY is_new, cst_id) AS stable_key, is_new FROM ids
