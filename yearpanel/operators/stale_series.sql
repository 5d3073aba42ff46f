WITH s AS (SELECT country_code, indicator_code, max(year) AS latest_year FROM stored_indicators GROUP BY ALL)
SELECT country_code, indicator_code, latest_year,
       CAST((SELECT max(year) FROM stored_indicators) - latest_year AS INTEGER) AS lag_years
FROM s WHERE latest_year < (SELECT max(year) FROM stored_indicators)
