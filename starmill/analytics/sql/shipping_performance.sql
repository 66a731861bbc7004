-- uses: described_sales
SELECT
    country,
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS line_count,
    avg(shipping_date - order_date) AS avg_days,
    list_sort(list(shipping_date - order_date))[(9 * count(*) + 9) // 10]::INTEGER AS p90_days,
    count(*) FILTER (shipping_date > due_date) AS shipped_after_due
FROM described_sales
WHERE shipping_date >= order_date
GROUP BY 1, 2
