-- uses: landed_pages
SELECT response_id, CAST(pos AS INTEGER) AS pos, rec->'country'->>'id' AS country_id,
       rec->'indicator'->>'id' AS indicator_id, rec->>'date' AS date, CAST(rec->>'value' AS DOUBLE) AS value
FROM (
  SELECT *, unnest(CAST(json_extract(body, '$[1]') AS JSON[])) AS rec,
         generate_subscripts(CAST(json_extract(body, '$[1]') AS JSON[]), 1) AS pos
  FROM (SELECT * FROM landed_pages WHERE outcome = 'ok')
)
