-- uses: dim_customers, silver_crm_sales_details, customer_identity_groups, customer_duplicate_candidates
WITH RECURSIVE pairs (one, other) AS (
    SELECT cst_id, group_id FROM customer_identity_groups
    UNION ALL SELECT customer_id_a, customer_id_b FROM customer_duplicate_candidates
), reachable (customer_id, member) AS (
    SELECT customer_id, customer_id FROM dim_customers
    UNION
    SELECT customer_id, other
    FROM reachable JOIN (FROM pairs UNION ALL SELECT other, one FROM pairs) ON member = one
), masters AS (
    SELECT customer_id, min(member) AS master_id FROM reachable GROUP BY ALL
), people AS (
    SELECT
        master_id,
        count(DISTINCT customer_id) AS account_count,
        arg_min(first_name, age) FILTER (first_name NOT IN ('', 'unknown')) AS first_name,
        arg_min(last_name, age) FILTER (last_name NOT IN ('', 'unknown')) AS last_name,
        arg_min(country, age) FILTER (country NOT IN ('', 'unknown')) AS country,
        arg_min(gender, age) FILTER (gender NOT IN ('', 'unknown')) AS gender,
        arg_min(birthdate, age) AS birthdate
    FROM (SELECT *, row_number() OVER (ORDER BY create_date DESC NULLS LAST, customer_key) AS age FROM dim_customers)
    JOIN masters USING (customer_id)
    GROUP BY master_id
), bought AS (
    SELECT master_id, count(sls_cust_id) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS total_sales
    FROM masters LEFT JOIN silver_crm_sales_details ON sls_cust_id = customer_id
    GROUP BY ALL
)
SELECT * FROM people JOIN bought USING (master_id)
