-- uses: dq_customer_pk, dq_product_pk, dq_product_cost, dq_product_date_order, dq_raw_due_date
-- uses: dq_sales_date_order, dq_sales_consistency, dq_birthdate_range, dq_coded_values
-- uses: dq_customer_key_spaces, dq_product_name_spaces, dq_category_spaces
WITH violations (check_name, findings) AS (
    SELECT 'customer_pk', count(*) FROM dq_customer_pk WHERE layer = 'silver'
    UNION ALL SELECT 'product_pk', count(*) FROM dq_product_pk
    UNION ALL SELECT 'product_cost', count(*) FROM dq_product_cost
    UNION ALL SELECT 'product_date_order', count(*) FROM dq_product_date_order
    UNION ALL SELECT 'raw_due_date', count(*) FROM dq_raw_due_date
    UNION ALL SELECT 'sales_date_order', count(*) FROM dq_sales_date_order
    UNION ALL SELECT 'sales_consistency', count(*) FROM dq_sales_consistency
    UNION ALL SELECT 'birthdate_range', count(*) FROM dq_birthdate_range WHERE layer = 'silver'
    UNION ALL SELECT 'customer_key_spaces', count(*) FROM dq_customer_key_spaces
    UNION ALL SELECT 'product_name_spaces', count(*) FROM dq_product_name_spaces
    UNION ALL SELECT 'category_spaces', count(*) FROM dq_category_spaces
)
SELECT *, if(findings = 0, 'pass', 'fail') AS status FROM violations
UNION ALL
SELECT column_name || '_values', count(row_count), 'review'
FROM (VALUES ('cst_marital_status'), ('prd_line'), ('gen'), ('cntry'), ('maintenance')) AS coded (column_name)
LEFT JOIN dq_coded_values USING (column_name)
GROUP BY column_name
