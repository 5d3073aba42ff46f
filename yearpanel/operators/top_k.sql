WITH m AS (SELECT indicator_code, max(year) AS y FROM stored_indicators GROUP BY indicator_code)
SELECT s.indicator_code, CAST(row_number() OVER (PARTITION BY s.indicator_code ORDER BY s.value DESC, s.country_code) AS INTEGER) AS rank,
       s.country_code, s.year, s.value
FROM stored_indicators s JOIN m ON s.indicator_code = m.indicator_code AND s.year = m.y
WHERE s.value IS NOT NULL
QUALIFY rank <= 3
