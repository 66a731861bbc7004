-- uses: delivered_warehouse_contents
SELECT * FROM delivered_warehouse_contents
