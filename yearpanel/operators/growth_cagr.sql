-- uses: clean_rows
WITH s AS (
  SELECT country_code, indicator_code, min(year) AS first_year, max(year) AS last_year,
         arg_min(value, year) AS first_value, arg_max(value, year) AS last_value
  FROM clean_rows GROUP BY ALL
)
SELECT *, (pow(last_value / first_value, 1.0 / (last_year - first_year)) - 1) * 100 AS cagr_pct
FROM s WHERE last_year > first_year AND first_value > 0 AND last_value > 0
