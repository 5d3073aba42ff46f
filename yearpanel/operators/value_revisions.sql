-- uses: landed_records
SELECT country_code, indicator_code, year, count(DISTINCT value) AS distinct_values,
       arg_min(value, (extracted_at, response_id, pos)) AS first_value,
       arg_max(value, (extracted_at, -response_id, -pos)) AS last_value,
       min(value) AS min_value, max(value) AS max_value, count(DISTINCT response_id) AS fetches
FROM landed_records WHERE value IS NOT NULL GROUP BY ALL HAVING count(DISTINCT value) >= 2
