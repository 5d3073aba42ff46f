-- uses: clean_rows
SELECT country_code, indicator_code, count(*) AS n, regr_slope(value, year) AS slope,
       regr_intercept(value, year) + regr_slope(value, year) * 2010 AS level_2010,
       CASE WHEN var_pop(value) = 0 THEN NULL ELSE regr_r2(value, year) END AS r2
FROM clean_rows GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT year) >= 2
