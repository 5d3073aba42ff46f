-- uses: clean_rows
SELECT country_code, indicator_code, year, CAST(CAST(value AS VARCHAR) AS DECIMAL(20,2)) AS value, decade, period FROM clean_rows
