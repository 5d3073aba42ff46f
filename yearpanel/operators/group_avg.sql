SELECT country_name, CAST(avg(value) AS DECIMAL(24,6)) AS avg_value, count(*) AS row_count
FROM stored_indicators WHERE indicator_code = 'NY.GDP.MKTP.KD.ZG' GROUP BY country_name
