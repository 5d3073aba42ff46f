SELECT * FROM stored_indicators WHERE year = (SELECT max(year) FROM stored_indicators)
