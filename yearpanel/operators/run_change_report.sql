-- uses: landed_records
WITH runs AS (SELECT run_id, min(fetched_at) AS started_at FROM api_responses GROUP BY run_id),
asked AS (
  SELECT DISTINCT run_id, country_code, indicator_code, CAST(unnest(range(start_year, end_year + 1)) AS INTEGER) AS year FROM api_responses
), got AS (
  SELECT run_id, country_code, indicator_code, year,
         arg_min(value, (extracted_at, response_id, pos)) FILTER (WHERE value IS NOT NULL) AS value
  FROM landed_records GROUP BY ALL
), compared AS (
  SELECT a.run_id, g.run_id IS NOT NULL AS found, g.value, lag(a.run_id) OVER w AS earlier, lag(g.value) OVER w AS old
  FROM asked a JOIN runs USING (run_id) LEFT JOIN got g USING (run_id, country_code, indicator_code, year)
  WINDOW w AS (PARTITION BY a.country_code, a.indicator_code, a.year ORDER BY started_at, a.run_id)
)
SELECT run_id, any_value(started_at) AS started_at, count(c.found) AS asked,
       count(*) FILTER (c.found IS NOT NULL AND earlier IS NULL) AS first_asked,
       count(*) FILTER (earlier IS NOT NULL AND value IS NOT NULL AND old IS NULL) AS added,
       count(*) FILTER (earlier IS NOT NULL AND value <> old) AS revised,
       count(*) FILTER (earlier IS NOT NULL AND value IS NULL AND old IS NOT NULL AND found) AS withdrawn,
       count(*) FILTER (earlier IS NOT NULL AND value IS NULL AND old IS NOT NULL AND NOT found) AS lost,
       count(*) FILTER (earlier IS NOT NULL AND value IS NOT DISTINCT FROM old) AS unchanged
FROM runs LEFT JOIN compared c USING (run_id) GROUP BY run_id
