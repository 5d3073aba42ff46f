SELECT * FROM stored_indicators WHERE year >= year(current_date) - 10
