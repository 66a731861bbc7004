-- uses: dim_customers
SELECT min(birthdate) AS youngest_birthdate, max(birthdate) AS oldest_birthdate FROM dim_customers
