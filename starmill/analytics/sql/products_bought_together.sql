-- uses: fact_sales
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS holding_orders
    FROM (
        SELECT DISTINCT order_number, product_key
        FROM fact_sales
        WHERE order_number IS NOT NULL AND product_key IS NOT NULL
    )
), pairs AS (
    SELECT
        a.product_key AS product_key_a, b.product_key AS product_key_b, count(*) AS pair_orders,
        a.holding_orders AS orders_a, b.holding_orders AS orders_b
    FROM contents AS a JOIN contents AS b USING (order_number)
    WHERE a.product_key < b.product_key
    GROUP BY ALL
    HAVING pair_orders >= 3
)
SELECT *, pair_orders * (SELECT count(DISTINCT order_number) FROM contents) / (orders_a * orders_b) AS lift
FROM pairs
