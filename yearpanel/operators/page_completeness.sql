-- uses: landed_pages
SELECT run_id, request_no,
       max(TRY_CAST(json_extract(jbody, '$[0].pages') AS INTEGER)) FILTER (WHERE good) AS announced,
       CAST(count(DISTINCT page) FILTER (WHERE good) AS INTEGER) AS good_pages,
       coalesce(max(TRY_CAST(json_extract(jbody, '$[0].pages') AS INTEGER)) FILTER (WHERE good) IS NOT NULL
         AND count(DISTINCT page) FILTER (WHERE good) >= max(TRY_CAST(json_extract(jbody, '$[0].pages') AS INTEGER)) FILTER (WHERE good), false) AS complete
FROM (SELECT *, outcome = 'ok' OR (outcome = 'empty' AND json_type(jbody, '$[0]') = 'OBJECT') AS good FROM landed_pages)
GROUP BY run_id, request_no
