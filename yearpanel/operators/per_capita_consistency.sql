-- uses: clean_rows
WITH w AS (
  SELECT country_code, year,
         max(CASE WHEN indicator_code = 'NY.GDP.MKTP.CD' THEN value END) AS gdp,
         max(CASE WHEN indicator_code = 'SP.POP.TOTL' THEN value END) AS pop,
         max(CASE WHEN indicator_code = 'NY.GDP.PCAP.CD' THEN value END) AS reported
  FROM clean_rows GROUP BY ALL
)
SELECT country_code, year, reported, gdp / pop AS implied,
       CASE WHEN gdp / pop = 0 THEN NULL ELSE reported / (gdp / pop) END AS ratio
FROM w WHERE gdp IS NOT NULL AND pop > 0 AND reported IS NOT NULL
