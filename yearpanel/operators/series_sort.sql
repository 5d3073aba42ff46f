SELECT * FROM stored_indicators ORDER BY country_code, indicator_code, year DESC
