-- uses: landed_pages
SELECT response_id, run_id, request_no, page, CAST(pos AS INTEGER) AS pos, country_code,
       rec->'country'->>'id' AS payload_country_id, rec->'country'->>'value' AS country_name,
       rec->'indicator'->>'id' AS indicator_code, rec->'indicator'->>'value' AS indicator_name,
       CAST(rec->>'date' AS INTEGER) AS year, CAST(rec->>'value' AS DOUBLE) AS value,
       fetched_at AS extracted_at
FROM (
  SELECT *, unnest(CAST(json_extract(body, '$[1]') AS JSON[])) AS rec,
         generate_subscripts(CAST(json_extract(body, '$[1]') AS JSON[]), 1) AS pos
  FROM (SELECT * FROM landed_pages WHERE outcome = 'ok')
)
