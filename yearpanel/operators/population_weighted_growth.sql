-- uses: clean_rows
WITH p AS (
  SELECT continent, country_code, year,
         max(CASE WHEN indicator_code = 'NY.GDP.MKTP.KD.ZG' THEN value END) AS g,
         max(CASE WHEN indicator_code = 'SP.POP.TOTL' THEN value END) AS p
  FROM clean_rows WHERE continent IS NOT NULL GROUP BY ALL
)
SELECT continent, year, sum(g * p) / sum(p) AS weighted_growth, count(*) AS economies
FROM p WHERE g IS NOT NULL AND p > 0 GROUP BY ALL
