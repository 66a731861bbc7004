-- uses: fact_sales, dim_customers, dim_products
SELECT measure_name, measure_value::BIGINT AS measure_value
FROM (
    VALUES
        ('Total Sales', (SELECT sum(sales_amount) FROM fact_sales)),
        ('Total quantity', (SELECT sum(quantity) FROM fact_sales)),
        ('Average Price', (SELECT sum(price) // nullif(count(price), 0) FROM fact_sales)),
        ('Total Nr. Orders', (SELECT count(DISTINCT order_number) FROM fact_sales)),
        ('Total Nr. Products', (SELECT count(product_name) FROM dim_products)),
        ('Total Nr. Customers', (SELECT count(*) FROM dim_customers))
) AS measures (measure_name, measure_value)
