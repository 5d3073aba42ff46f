-- uses: landed_pages
SELECT response_id, run_id, request_no, country_code, indicator_code, start_year, end_year, per_page, page,
       request_url, fetched_at, landed_at, http_status, body, error, outcome
FROM landed_pages WHERE outcome IN ('timeout', 'http_error', 'bad_json', 'error_envelope')
