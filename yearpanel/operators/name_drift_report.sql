-- uses: landed_records
WITH n AS (
  SELECT DISTINCT country_code, country_name FROM (
    SELECT country_code, country_name FROM landed_records UNION ALL SELECT country_code, country_name FROM stored_indicators
  ) WHERE country_name IS NOT NULL
)
SELECT country_code, CAST(count(*) AS INTEGER) AS name_count, list_sort(list(country_name)) AS names
FROM n GROUP BY country_code HAVING count(*) >= 2
