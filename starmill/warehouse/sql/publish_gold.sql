-- uses: report_customers, report_products
SELECT
    'dim_customers' AS object_name,
    count(*) AS row_count,
    count(*) - count(customer_key) AS unkeyed_rows,
    NULL::BIGINT AS total_sales
FROM dim_customers
UNION ALL
SELECT 'dim_products', count(*), count(*) - count(product_key), NULL FROM dim_products
UNION ALL
SELECT 'fact_sales', count(*), count(*) - count(customer_key + product_key), sum(sales_amount)::BIGINT
FROM fact_sales
UNION ALL
SELECT 'report_customers', count(*), count(*) - count(customer_key), sum(total_sales)::BIGINT
FROM report_customers
UNION ALL
SELECT 'report_products', count(*), count(*) - count(product_key), sum(total_sales)::BIGINT
FROM report_products
