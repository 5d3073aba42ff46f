-- uses: clean_rows
SELECT country_code, indicator_code,
       arg_max(country_name, year) FILTER (WHERE country_name IS NOT NULL) AS country_name,
       arg_max(indicator_name, year) FILTER (WHERE indicator_name IS NOT NULL) AS indicator_name,
       max(year) AS year,
       arg_max(value, year) AS value,
       arg_max(extracted_at, year) AS extracted_at,
       arg_max(decade, year) AS decade,
       arg_max(period, year) FILTER (WHERE period IS NOT NULL) AS period,
       arg_max(continent, year) FILTER (WHERE continent IS NOT NULL) AS continent
FROM clean_rows GROUP BY country_code, indicator_code
