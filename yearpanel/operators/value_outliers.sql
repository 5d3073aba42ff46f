-- uses: clean_rows
WITH m AS (
  SELECT *, median(value) OVER g AS median, count(*) OVER g AS n
  FROM clean_rows WINDOW g AS (PARTITION BY indicator_code, year)
), d AS (
  SELECT *, median(abs(value - median)) OVER (PARTITION BY indicator_code, year) AS mad FROM m WHERE n >= 5
)
SELECT country_code, indicator_code, year, value, median, mad, abs(value - median) / mad AS score
FROM d WHERE mad > 0 AND abs(value - median) / mad > 5
