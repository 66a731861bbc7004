-- uses: merge_sales_orders
SELECT * EXCLUDE (is_delivered) FROM merge_sales_orders
