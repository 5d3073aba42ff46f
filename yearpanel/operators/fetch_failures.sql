-- uses: landed_pages
SELECT run_id, request_no, country_code, indicator_code,
       CAST(count(*) FILTER (WHERE outcome IN ('timeout', 'http_error', 'bad_json', 'error_envelope')) AS INTEGER) AS failed_pages,
       CAST(count(*) AS INTEGER) AS pages
FROM landed_pages GROUP BY ALL
HAVING count(*) FILTER (WHERE outcome IN ('timeout', 'http_error', 'bad_json', 'error_envelope')) > 0
