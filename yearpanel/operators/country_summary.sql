WITH newest AS (
  SELECT * FROM stored_indicators
  QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code ORDER BY year DESC) = 1
), g AS (
  SELECT country_code, country_name,
         CAST(count(DISTINCT indicator_code) AS INTEGER) AS total_indicators,
         max(CASE WHEN indicator_code = 'NY.GDP.MKTP.CD' THEN value END) AS latest_gdp,
         CAST(round(max(CASE WHEN indicator_code = 'SP.POP.TOTL' THEN value END), 0) AS BIGINT) AS latest_population,
         CAST(round(CAST(avg(CASE WHEN indicator_code = 'NY.GDP.MKTP.KD.ZG' THEN value END) AS DECIMAL(24,6)), 2) AS DECIMAL(10,2)) AS avg_gdp_growth,
         max(year) AS newest_year
  FROM newest GROUP BY country_code, country_name
)
SELECT country_code, country_name, total_indicators, CAST(latest_gdp AS DECIMAL(20,2)) AS latest_gdp,
       latest_population, avg_gdp_growth
FROM g QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY newest_year DESC, country_name) = 1
