-- uses: silver_erp_cust_az12, delivered_silver_erp_cust_az12
SELECT * FROM delivered_silver_erp_cust_az12 WHERE cid IS NOT NULL
UNION ALL
SELECT *
FROM silver_erp_cust_az12 AS kept
ANTI JOIN delivered_silver_erp_cust_az12 AS incoming
    ON upper(rtrim(kept.cid, ' ')) = upper(rtrim(incoming.cid, ' '))
