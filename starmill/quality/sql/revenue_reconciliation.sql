-- uses: silver_crm_sales_details, fact_sales
WITH stages AS (
    SELECT
        if(sls_order_dt BETWEEN 10000000 AND 99999999, try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE, NULL)
            AS day,
        1 AS source_line,
        sls_sales AS raw
    FROM crm_sales_details
    UNION ALL BY NAME
    SELECT sls_order_dt AS day, sls_sales AS silver FROM silver_crm_sales_details
    UNION ALL BY NAME
    SELECT
        order_date AS day,
        1 AS fact_line,
        sales_amount AS fact,
        if(customer_key IS NULL OR product_key IS NULL, sales_amount, 0) AS orphan
    FROM fact_sales
)
SELECT
    date_trunc('month', day)::DATE AS order_month,
    count(source_line) AS source_lines,
    coalesce(sum(raw), 0)::BIGINT AS raw_revenue,
    coalesce(sum(silver), 0)::BIGINT AS silver_revenue,
    count(fact_line) AS fact_lines,
    coalesce(sum(fact), 0)::BIGINT AS fact_revenue,
    coalesce(sum(orphan), 0)::BIGINT AS orphan_revenue
FROM stages
GROUP BY ALL
