-- uses: dq_dimension_keys, dq_fact_orphans
SELECT *, if(findings = 0, 'pass', 'fail') AS status
FROM (
    VALUES
        ('customer_key_unique', (SELECT count(*) FROM dim_customers),
            (SELECT count(*) FROM dq_dimension_keys WHERE column_name = 'customer_key')),
        ('product_key_unique', (SELECT count(*) FROM dim_products),
            (SELECT count(*) FROM dq_dimension_keys WHERE column_name = 'product_key')),
        ('fact_orphans', (SELECT count(*) FROM fact_sales), (SELECT count(*) FROM dq_fact_orphans))
) AS outcomes (check_name, rows_checked, findings)
