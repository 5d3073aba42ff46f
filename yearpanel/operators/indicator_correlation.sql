-- uses: clean_rows
WITH p AS (
  SELECT country_code, year,
         max(CASE WHEN indicator_code = 'NY.GDP.MKTP.KD.ZG' THEN value END) AS a,
         max(CASE WHEN indicator_code = 'FP.CPI.TOTL.ZG' THEN value END) AS b
  FROM clean_rows WHERE indicator_code IN ('NY.GDP.MKTP.KD.ZG', 'FP.CPI.TOTL.ZG') GROUP BY ALL
)
SELECT country_code, count(*) AS years, corr(a, b) AS correlation
FROM p WHERE a IS NOT NULL AND b IS NOT NULL
GROUP BY country_code HAVING count(*) >= 3 AND stddev_pop(a) > 0 AND stddev_pop(b) > 0
