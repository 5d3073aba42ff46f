-- uses: clean_rows
WITH a AS (
  SELECT country_code, indicator_code, count(DISTINCT (run_id, request_no)) AS requests,
         count(DISTINCT response_id) FILTER (WHERE outcome IN ('timeout', 'http_error', 'bad_json', 'error_envelope')) AS failed_pages
  FROM landed_pages GROUP BY ALL
)
SELECT * FROM a WHERE (country_code, indicator_code) NOT IN (SELECT DISTINCT country_code, indicator_code FROM clean_rows)
