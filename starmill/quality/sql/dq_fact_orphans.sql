-- uses: described_sales
SELECT
    order_number, product_key, customer_key, order_date, shipping_date, due_date,
    sales_amount, quantity, price, customer_number, product_number
FROM described_sales
WHERE customer_id IS NULL OR product_number IS NULL
