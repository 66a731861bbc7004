-- uses: publish_gold, reloaded_publish_gold
SELECT
    object_name,
    object_name != 'dim_customers' AS source_reloaded,
    earlier.row_count AS rows_before,
    earlier.total_sales AS sales_before,
    later.* EXCLUDE (object_name)
FROM publish_gold AS earlier JOIN reloaded_publish_gold AS later USING (object_name)
