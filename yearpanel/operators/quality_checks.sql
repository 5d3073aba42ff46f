-- uses: clean_rows
SELECT count(*) FILTER (WHERE country_code IS NULL) AS null_country,
       count(*) FILTER (WHERE year IS NULL) AS null_year,
       count(*) FILTER (WHERE year < 2000) AS early_year,
       (count(*) FILTER (WHERE country_code IS NULL OR year IS NULL OR year < 2000)) = 0 AS passed
FROM clean_rows
