-- uses: described_sales
WITH yearly AS (
    SELECT
        product_key,
        year(order_date)::INTEGER AS order_year,
        product_name,
        coalesce(sum(sales_amount), 0)::BIGINT AS total_sales
    FROM described_sales
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.*,
    avg(this.total_sales) OVER (PARTITION BY this.product_key) AS avg_yearly_sales,
    this.total_sales - year_before.total_sales AS change_from_prior_year
FROM yearly AS this
LEFT JOIN yearly AS year_before
    ON year_before.product_key = this.product_key AND year_before.order_year = this.order_year - 1
