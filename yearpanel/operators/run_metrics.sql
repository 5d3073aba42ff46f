-- uses: clean_rows, landed_pages, landed_records
SELECT (SELECT count(*) FROM landed_records WHERE value IS NOT NULL) AS rows_extracted,
       (SELECT count(*) - count(DISTINCT (country_code, indicator_code, year)) FROM landed_records WHERE value IS NOT NULL) AS duplicates_removed,
       (SELECT count(*) FROM clean_rows) AS rows_kept,
       (SELECT count(DISTINCT (run_id, request_no)) FROM landed_pages WHERE outcome IN ('timeout', 'http_error', 'bad_json', 'error_envelope')) AS failed_requests
