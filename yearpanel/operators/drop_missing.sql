-- uses: landed_records
SELECT * FROM (
  SELECT * FROM landed_records
  QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, year ORDER BY extracted_at, response_id, pos) = 1
) WHERE value IS NOT NULL AND NOT isnan(value)
