SELECT
    cst_id,
    cst_key,
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'m': 'Married', 's': 'Single'}[lower(trim(raw.cst_marital_status, ' '))], 'unknown')
        AS cst_marital_status,
    coalesce(MAP {'m': 'Male', 'f': 'Female'}[lower(trim(raw.cst_gndr, ' '))], 'unknown') AS cst_gndr,
    cst_create_date
FROM crm_cust_info AS raw
WHERE cst_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cst_id
    ORDER BY raw.cst_create_date DESC NULLS LAST, raw.cst_key NULLS LAST, raw.cst_firstname NULLS LAST,
        raw.cst_lastname NULLS LAST, raw.cst_marital_status NULLS LAST, raw.cst_gndr NULLS LAST
)
