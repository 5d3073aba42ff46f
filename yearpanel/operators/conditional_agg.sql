SELECT country_code,
       max(CASE WHEN indicator_code = 'NY.GDP.MKTP.CD' THEN value END) AS max_gdp,
       max(CASE WHEN indicator_code = 'SP.POP.TOTL' THEN value END) AS max_population,
       CAST(avg(CASE WHEN indicator_code = 'NY.GDP.MKTP.KD.ZG' THEN value END) AS DECIMAL(24,6)) AS avg_growth
FROM stored_indicators GROUP BY country_code
