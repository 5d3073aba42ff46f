SELECT * FROM stored_indicators
QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code ORDER BY year DESC) = 1
