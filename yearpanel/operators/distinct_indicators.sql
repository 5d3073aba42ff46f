SELECT country_code, count(DISTINCT indicator_code) AS indicator_count FROM stored_indicators GROUP BY country_code
