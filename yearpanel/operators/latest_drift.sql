WITH f AS (SELECT country_code, indicator_code, year AS fact_year, value AS fact_value FROM stored_indicators
           QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code ORDER BY year DESC) = 1)
SELECT coalesce(s.country_code, f.country_code) AS country_code, coalesce(s.indicator_code, f.indicator_code) AS indicator_code,
       s.latest_year AS stored_year, s.latest_value AS stored_value, f.fact_year, f.fact_value
FROM stored_latest s FULL OUTER JOIN f ON s.country_code = f.country_code AND s.indicator_code = f.indicator_code
WHERE s.country_code IS NULL OR f.country_code IS NULL
   OR s.latest_year IS DISTINCT FROM f.fact_year OR s.latest_value IS DISTINCT FROM f.fact_value
