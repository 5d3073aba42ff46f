-- uses: landed_records
SELECT country_code, country_name, indicator_code, indicator_name, year,
       round_even(value * 100, 0) / 100 AS value, extracted_at,
       CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
       CASE WHEN year BETWEEN 2000 AND 2010 THEN '2000s'
            WHEN year > 2010 AND year <= 2015 THEN '2010-2015'
            WHEN year > 2015 AND year <= 2020 THEN '2015-2020'
            WHEN year > 2020 AND year <= 2025 THEN '2020s' END AS period,
       CASE WHEN country_code IN ('IND', 'CHN', 'JPN') THEN 'Asia'
            WHEN country_code = 'USA' THEN 'North America'
            WHEN country_code = 'BRA' THEN 'South America'
            WHEN country_code IN ('GBR', 'DEU') THEN 'Europe' END AS continent
FROM (
  SELECT * FROM landed_records WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, year
                             ORDER BY extracted_at, response_id, pos) = 1
)
WHERE NOT isnan(value)
