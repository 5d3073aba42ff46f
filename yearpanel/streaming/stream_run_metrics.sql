-- uses: landed_pages
SELECT run_id, count(DISTINCT request_no) AS requests, count(*) AS pages,
       count(*) FILTER (WHERE outcome IN ('timeout', 'http_error', 'bad_json', 'error_envelope')) AS failed_pages,
       CAST(sum(CASE WHEN outcome = 'ok' THEN
         (SELECT count(*) FROM (SELECT unnest(CAST(json_extract(CASE WHEN outcome = 'ok' THEN jbody END, '$[1]') AS JSON[])) AS r)
          WHERE r->>'value' IS NOT NULL) ELSE 0 END) AS BIGINT) AS records,
       count(*) FILTER (WHERE landed_at > fetched_at + INTERVAL 24 HOURS) AS late_pages,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM landed_pages GROUP BY run_id
