-- uses: dim_customers
WITH people AS (
    SELECT customer_id, birthdate, country, string_split(lower(first_name || ' ' || last_name), '') AS letters
    FROM dim_customers
    WHERE birthdate IS NOT NULL AND country <> 'unknown' AND first_name <> '' AND last_name <> ''
), pairs AS (
    SELECT
        a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
        a.letters AS one, b.letters AS other, list_distinct(a.letters || b.letters) AS alphabet
    FROM people AS a JOIN people AS b USING (birthdate, country)
    WHERE a.customer_id < b.customer_id
)
-- DuckDB measures edits in bytes, so each pair's code points are first mapped to single bytes.
SELECT DISTINCT
    customer_id_a,
    customer_id_b,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
    )::INTEGER AS name_distance
FROM pairs
WHERE name_distance <= 2
