-- uses: clean_rows
WITH nxt AS (
  SELECT country_code, indicator_code, year AS y0, value AS v0,
         lead(year) OVER w AS y1, lead(value) OVER w AS v1
  FROM clean_rows WINDOW w AS (PARTITION BY country_code, indicator_code ORDER BY year)
)
SELECT country_code, indicator_code, CAST(y AS INTEGER) AS year, v0 + (v1 - v0) * (y - y0) / (y1 - y0) AS value
FROM nxt, LATERAL (SELECT unnest(range(y0 + 1, y1)) AS y)
WHERE y1 - y0 > 1
