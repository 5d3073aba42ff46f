-- uses: clean_rows
SELECT c.indicator_code, c.indicator_name, count(DISTINCT r.country_code) AS economies, count(r.year) AS observations,
       min(r.year) AS first_year, max(r.year) AS last_year
FROM indicator_catalog c LEFT JOIN clean_rows r ON r.indicator_code = c.indicator_code
GROUP BY c.indicator_code, c.indicator_name
