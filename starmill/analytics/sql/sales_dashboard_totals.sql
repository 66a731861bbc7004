-- uses: described_sales
SELECT
    grouping(order_year, country, category)::INTEGER AS total_level,
    order_year, country, category,
    count(*) AS line_count,
    coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
    count(DISTINCT order_number) AS total_orders,
    count(DISTINCT customer_key) AS total_customers
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM described_sales)
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
