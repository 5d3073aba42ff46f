SELECT * FROM stored_indicators WHERE indicator_code = 'NY.GDP.MKTP.CD' AND country_code IN ('IND', 'CHN')
