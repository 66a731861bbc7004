-- uses: report_customers
WITH segments AS (
    SELECT
        customer_segments, age_groups,
        count(*) AS total_customers,
        coalesce(sum(total_sales), 0)::BIGINT AS total_sales,
        avg(recency) AS avg_recency
    FROM report_customers
    WHERE customer_key IS NOT NULL
    GROUP BY ALL
)
SELECT *, total_sales / nullif(sum(total_sales) OVER (), 0) AS sales_share FROM segments
