-- uses: clean_rows
SELECT country_code, indicator_code, min(year) AS first_year, max(year) AS last_year, count(*) AS years_present,
       CAST(max(year) - min(year) + 1 - count(*) AS BIGINT) AS years_missing
FROM clean_rows GROUP BY ALL
