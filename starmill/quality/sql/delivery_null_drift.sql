-- uses: null_shares, delivered_null_shares, load_bronze
SELECT
    table_name,
    column_name,
    so_far.null_share AS stored_null_share,
    delivery.null_share AS delivered_null_share,
    loaded_rows = 0 OR loaded_rows < rejected_lines
        OR coalesce(abs(delivery.null_share - so_far.null_share) > 0.05, false) AS has_drifted,
    loaded_rows AS delivered_rows,
    rejected_lines
FROM null_shares AS so_far
JOIN delivered_null_shares AS delivery USING (table_name, column_name)
JOIN load_bronze USING (table_name)
