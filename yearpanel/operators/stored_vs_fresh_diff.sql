-- uses: clean_rows
WITH f AS (SELECT country_code, indicator_code, year, CAST(CAST(value AS VARCHAR) AS DECIMAL(20,2)) AS fresh_value FROM clean_rows)
SELECT coalesce(s.country_code, f.country_code) AS country_code, coalesce(s.indicator_code, f.indicator_code) AS indicator_code,
       coalesce(s.year, f.year) AS year, s.value AS stored_value, f.fresh_value,
       CASE WHEN s.country_code IS NULL THEN 'new' WHEN f.country_code IS NULL THEN 'stored_only'
            WHEN s.value IS DISTINCT FROM f.fresh_value THEN 'changed' ELSE 'same' END AS status
FROM stored_indicators s FULL OUTER JOIN f ON s.country_code = f.country_code AND s.indicator_code = f.indicator_code AND s.year = f.year
