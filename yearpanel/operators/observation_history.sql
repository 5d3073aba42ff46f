-- uses: landed_records
WITH fetched AS (
  SELECT country_code, indicator_code, year, value, extracted_at FROM landed_records
  QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, year, extracted_at ORDER BY response_id, pos) = 1
), numbered AS (
  SELECT *, row_number() OVER w AS n, lag(value) OVER w AS old FROM fetched
  WINDOW w AS (PARTITION BY country_code, indicator_code, year ORDER BY extracted_at)
)
SELECT country_code, indicator_code, year, CAST(row_number() OVER w AS INTEGER) AS version, value,
       extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to
FROM numbered WHERE n = 1 OR value IS DISTINCT FROM old
WINDOW w AS (PARTITION BY country_code, indicator_code, year ORDER BY extracted_at)
