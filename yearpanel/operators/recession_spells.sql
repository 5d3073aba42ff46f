-- uses: clean_rows
WITH growth AS (SELECT country_code, year, value FROM clean_rows WHERE indicator_code = 'NY.GDP.MKTP.KD.ZG'),
starts AS (  -- negative years without a negative year before them
  SELECT country_code, year FROM growth g WHERE value < 0
    AND NOT EXISTS (FROM growth p WHERE p.country_code = g.country_code AND p.year = g.year - 1 AND p.value < 0)
), members AS (
  SELECT g.country_code, g.year, g.value, max(s.year) AS start_year
  FROM growth g JOIN starts s ON s.country_code = g.country_code AND s.year <= g.year WHERE g.value < 0 GROUP BY ALL
)
SELECT country_code, start_year, max(year) AS end_year, CAST(count(*) AS INTEGER) AS years, min(value) AS worst_growth,
       100 * (product(1 + value / 100) - 1) AS total_change,
       max(year) = (SELECT max(year) FROM growth g WHERE g.country_code = members.country_code) AS ongoing
FROM members GROUP BY country_code, start_year
