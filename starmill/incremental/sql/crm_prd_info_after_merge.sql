-- uses: merge_product_versions
SELECT * EXCLUDE (is_delivered) FROM merge_product_versions
