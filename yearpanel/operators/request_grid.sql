WITH e AS (SELECT economy_code, row_number() OVER (ORDER BY economy_code) AS pe FROM economies),
     i AS (SELECT indicator_code, row_number() OVER (ORDER BY indicator_code) AS pi FROM indicator_catalog),
     n AS (SELECT count(*) AS n FROM indicator_catalog)
SELECT CAST((pe - 1) * n + pi AS BIGINT) AS request_no, economy_code AS country_code, indicator_code,
       2010 AS start_year, 2023 AS end_year
FROM e, i, n
