-- uses: silver_crm_cust_info, silver_erp_cust_az12, silver_erp_loc_a101
WITH merged AS (
    SELECT
        cst_id AS customer_id, cst_key AS customer_number,
        cst_firstname AS first_name, cst_lastname AS last_name,
        cntry AS country, cst_marital_status AS marital_status,
        coalesce(nullif(cst_gndr, 'unknown'), gen, 'unknown') AS gender,
        bdate AS birthdate, cst_create_date AS create_date
    FROM silver_crm_cust_info
    LEFT JOIN silver_erp_cust_az12 AS details ON upper(rtrim(cst_key, ' ')) = upper(rtrim(details.cid, ' '))
    LEFT JOIN silver_erp_loc_a101 AS places ON upper(rtrim(cst_key, ' ')) = upper(rtrim(places.cid, ' '))
)
SELECT
    row_number() OVER (ORDER BY customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST) AS customer_key,
    *
FROM merged
