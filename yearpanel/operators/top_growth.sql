SELECT country_name, CAST(avg(value) AS DECIMAL(24,6)) AS avg_gdp_growth
FROM stored_indicators
WHERE indicator_code = 'NY.GDP.MKTP.KD.ZG' AND year >= year(current_date) - 10
GROUP BY country_name
ORDER BY avg_gdp_growth DESC NULLS LAST, country_name
LIMIT 3
