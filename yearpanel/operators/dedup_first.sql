-- uses: landed_records
SELECT * FROM landed_records WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, year ORDER BY extracted_at, response_id, pos) = 1
