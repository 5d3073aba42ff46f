-- uses: landed_records
SELECT country_code, indicator_code, year,
       CASE WHEN year BETWEEN 2000 AND 2010 THEN '2000s'
            WHEN year > 2010 AND year <= 2015 THEN '2010-2015'
            WHEN year > 2015 AND year <= 2020 THEN '2015-2020'
            WHEN year > 2020 AND year <= 2025 THEN '2020s' END AS period
FROM landed_records WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, year ORDER BY extracted_at, response_id, pos) = 1
