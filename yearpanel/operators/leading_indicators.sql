-- uses: clean_rows
WITH members AS (
  SELECT * FROM clean_rows WHERE country_code IN (SELECT economy_code FROM economies WHERE NOT is_aggregate)
)
SELECT indicator_code, lag, count(*) AS economies, avg(r) AS mean_correlation, stddev_samp(r) / sqrt(count(*)) AS std_error
FROM (
  SELECT x.indicator_code, CAST(g.year - x.year AS INTEGER) AS lag, x.country_code, corr(x.value, g.value) AS r
  FROM members x JOIN members g ON g.country_code = x.country_code AND g.year - x.year BETWEEN 1 AND 3
  WHERE g.indicator_code = 'NY.GDP.MKTP.KD.ZG' AND x.indicator_code <> 'NY.GDP.MKTP.KD.ZG'
  GROUP BY ALL
  HAVING count(*) >= 5 AND min(x.value) < max(x.value) AND min(g.value) < max(g.value)
)
GROUP BY ALL
