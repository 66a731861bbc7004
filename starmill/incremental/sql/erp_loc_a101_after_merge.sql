-- uses: silver_erp_loc_a101, delivered_silver_erp_loc_a101
SELECT * FROM delivered_silver_erp_loc_a101 WHERE cid IS NOT NULL
UNION ALL
SELECT *
FROM silver_erp_loc_a101 AS kept
ANTI JOIN delivered_silver_erp_loc_a101 AS incoming
    ON upper(rtrim(kept.cid, ' ')) = upper(rtrim(incoming.cid, ' '))
