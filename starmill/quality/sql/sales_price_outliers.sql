-- uses: fact_sales
SELECT order_number, product_key, order_date, price, median(price) OVER (PARTITION BY product_key) AS median_price
FROM fact_sales
WHERE product_key IS NOT NULL AND price > 0
QUALIFY price > 5 * median_price OR 5 * price < median_price
