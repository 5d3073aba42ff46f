-- uses: clean_rows
SELECT country_code, indicator_code, count(*) AS n, max(year) AS last_year, arg_max(value, year) AS last_value,
       CASE WHEN count(*) >= 2 THEN coalesce(regr_slope(value, year), 0.0) ELSE 0.0 END AS slope,
       max(year) + 1 AS forecast_year,
       arg_max(value, year)
         + CASE WHEN count(*) >= 2 THEN coalesce(regr_slope(value, year), 0.0) ELSE 0.0 END AS forecast
FROM clean_rows GROUP BY ALL
