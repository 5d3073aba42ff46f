-- uses: landed_records
SELECT country_code, indicator_code, year, CAST(floor(year / 10) * 10 AS INTEGER) AS decade FROM landed_records
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, year ORDER BY extracted_at, response_id, pos) = 1
