-- uses: silver_erp_px_cat_g1v2, delivered_silver_erp_px_cat_g1v2
SELECT * FROM delivered_silver_erp_px_cat_g1v2 WHERE id IS NOT NULL
UNION ALL
SELECT *
FROM silver_erp_px_cat_g1v2 AS kept
ANTI JOIN delivered_silver_erp_px_cat_g1v2 AS incoming
    ON upper(rtrim(kept.id, ' ')) = upper(rtrim(incoming.id, ' '))
