-- uses: latest_rows
SELECT country_code, country_name, indicator_code, indicator_name, year, value, extracted_at, decade, period, continent FROM latest_rows
