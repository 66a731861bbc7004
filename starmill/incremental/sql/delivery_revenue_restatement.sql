-- uses: silver_crm_sales_details, delivered_silver_crm_sales_details
WITH lines AS (
    SELECT upper(rtrim(sls_ord_num, ' ')) AS order_key, sls_order_dt, sls_sales, true AS is_stored
    FROM silver_crm_sales_details
    UNION ALL
    SELECT upper(rtrim(sls_ord_num, ' ')), sls_order_dt, sls_sales, false
    FROM delivered_silver_crm_sales_details WHERE sls_ord_num IS NOT NULL
)
SELECT
    date_trunc('month', sls_order_dt)::DATE AS order_month,
    coalesce(sum(sls_sales) FILTER (is_stored), 0)::BIGINT AS revenue_before,
    coalesce(sum(sls_sales) FILTER (is_stored AND on_both_sides), 0)::BIGINT AS revenue_removed,
    coalesce(sum(sls_sales) FILTER (NOT is_stored AND on_both_sides), 0)::BIGINT AS revenue_corrected,
    coalesce(sum(sls_sales) FILTER (NOT is_stored AND NOT on_both_sides), 0)::BIGINT AS revenue_new,
    revenue_before - revenue_removed + revenue_corrected + revenue_new AS revenue_after,
    bool_or(is_stored) AND revenue_after != revenue_before AS is_restated
FROM (SELECT *, count(DISTINCT is_stored) OVER (PARTITION BY order_key) = 2 AS on_both_sides FROM lines)
GROUP BY order_month
