-- uses: clean_rows
SELECT country_code, indicator_code, period, avg(value) AS avg_value, count(*) AS years FROM clean_rows WHERE period IS NOT NULL GROUP BY ALL
