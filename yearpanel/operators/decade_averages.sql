-- uses: clean_rows
SELECT country_code, indicator_code, decade, avg(value) AS value FROM clean_rows GROUP BY ALL
