-- uses: merge_customers
SELECT * EXCLUDE (change_type) FROM merge_customers
