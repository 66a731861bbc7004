-- uses: silver_crm_sales_details, silver_crm_prd_info
WITH priced AS (
    SELECT
        upper(rtrim(sls_prd_key, ' ')) AS product_number,
        sls_sales,
        sls_quantity::BIGINT * (
            SELECT prd_cost
            FROM silver_crm_prd_info
            WHERE upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' ')) AND prd_start_dt <= sls_order_dt
            ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC
            LIMIT 1
        ) AS line_cost
    FROM silver_crm_sales_details
    WHERE sls_prd_key IS NOT NULL
)
SELECT
    product_number,
    count(*) AS line_count,
    count(sls_sales - line_cost) AS costed_lines,
    coalesce(sum(sls_sales) FILTER (line_cost IS NOT NULL), 0)::BIGINT AS revenue,
    coalesce(sum(line_cost) FILTER (sls_sales IS NOT NULL), 0)::BIGINT AS cost_of_goods,
    coalesce(sum(sls_sales - line_cost), 0)::BIGINT AS margin
FROM priced
GROUP BY ALL
