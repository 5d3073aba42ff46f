-- uses: clean_rows
SELECT continent, indicator_code, decade, avg(value) AS avg_value, count(DISTINCT country_code) AS economies,
       count(*) AS observations
FROM clean_rows WHERE continent IS NOT NULL GROUP BY ALL
