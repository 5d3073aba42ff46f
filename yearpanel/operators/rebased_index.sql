-- uses: clean_rows
WITH b AS (SELECT country_code, indicator_code, value AS base FROM clean_rows WHERE year = 2015)
SELECT c.country_code, c.indicator_code, c.year, 100.0 * c.value / b.base AS index_value
FROM clean_rows c JOIN b USING (country_code, indicator_code) WHERE b.base <> 0
