-- uses: clean_rows
WITH r AS (
  SELECT *, max(year) OVER w AS last, count(*) OVER w AS n
  FROM clean_rows WINDOW w AS (PARTITION BY country_code, indicator_code)
), tr AS (SELECT * FROM r WHERE n >= 3 AND year < last),
te AS (SELECT country_code, indicator_code, year AS actual_year, value AS actual FROM r WHERE n >= 3 AND year = last),
f AS (
  SELECT country_code, indicator_code, max(year) AS last_year, arg_max(value, year) AS last_value,
         CASE WHEN count(*) >= 2 THEN coalesce(regr_slope(value, year), 0.0) ELSE 0.0 END AS slope
  FROM tr GROUP BY ALL
), e AS (
  SELECT f.indicator_code, abs(last_value + slope * (actual_year - last_year) - actual) AS em,
         abs(last_value - actual) AS en
  FROM f JOIN te USING (country_code, indicator_code)
)
SELECT indicator_code, count(*) AS series, avg(em) AS mae_model, avg(en) AS mae_naive,
       avg(CASE WHEN em < en THEN 1.0 ELSE 0.0 END) AS model_better_share
FROM e GROUP BY indicator_code
