-- uses: landed_pages, landed_records
SELECT run_id, measure, value,
       CASE WHEN n >= 5 THEN mean END AS expected,
       CASE WHEN n >= 5 THEN mean + 3 * spread END AS upper_limit,
       coalesce(n >= 5 AND value > mean + 3 * spread + 1e-9, false) AS alert
FROM (
  SELECT *, count(value) OVER before AS n, avg(value) OVER before AS mean, stddev_pop(value) OVER before AS spread
  FROM (
    SELECT p.run_id, started_at, unnest(['failed_pages', 'null_values', 'missing_series']) AS measure,
           unnest([failed_pages, null_values, missing_series]) AS value
    FROM (SELECT run_id, min(fetched_at) AS started_at,
                 avg(CAST(outcome NOT IN ('ok', 'empty') AS INTEGER)) AS failed_pages
          FROM landed_pages GROUP BY run_id) p
    LEFT JOIN (SELECT run_id, avg(CAST(value IS NULL AS INTEGER)) AS null_values
               FROM landed_records GROUP BY run_id) r ON r.run_id = p.run_id
    JOIN (SELECT a.run_id, avg(CAST(g.run_id IS NULL AS INTEGER)) AS missing_series
          FROM (SELECT DISTINCT run_id, country_code, indicator_code FROM landed_pages) a
          LEFT JOIN (SELECT DISTINCT run_id, country_code, indicator_code FROM landed_records WHERE value IS NOT NULL) g
            ON (g.run_id, g.country_code, g.indicator_code) = (a.run_id, a.country_code, a.indicator_code)
          GROUP BY a.run_id) s ON s.run_id = p.run_id
  )
  WINDOW before AS (PARTITION BY measure ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
