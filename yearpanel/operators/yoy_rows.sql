-- uses: clean_rows
SELECT * EXCLUDE (prev), (value / prev - 1) * 100 AS yoy_change
FROM (SELECT *, lag(value) OVER (PARTITION BY country_code, indicator_code ORDER BY year) AS prev FROM clean_rows)
WHERE prev IS NOT NULL AND prev <> 0
