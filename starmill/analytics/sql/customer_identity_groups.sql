WITH RECURSIVE records AS (
    SELECT DISTINCT cst_id, nullif(upper(trim(cst_key, ' ')), '') AS number
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
), links AS (
    SELECT a.cst_id AS one, b.cst_id AS other FROM records AS a JOIN records AS b USING (number)
), reachable (cst_id, member) AS (
    SELECT cst_id, cst_id FROM records
    UNION
    SELECT cst_id, other FROM reachable JOIN links ON member = one
)
SELECT cst_id, min(member) AS group_id, count(DISTINCT member) AS group_size FROM reachable GROUP BY ALL
