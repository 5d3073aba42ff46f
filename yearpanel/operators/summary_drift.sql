WITH newest AS (
  SELECT * FROM stored_indicators
  QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code ORDER BY year DESC) = 1
), g AS (
  SELECT country_code, country_name, CAST(count(DISTINCT indicator_code) AS INTEGER) AS total_indicators,
         CAST(max(CASE WHEN indicator_code = 'NY.GDP.MKTP.CD' THEN value END) AS DECIMAL(20,2)) AS latest_gdp,
         CAST(round(max(CASE WHEN indicator_code = 'SP.POP.TOTL' THEN value END), 0) AS BIGINT) AS latest_population,
         CAST(round(CAST(avg(CASE WHEN indicator_code = 'NY.GDP.MKTP.KD.ZG' THEN value END) AS DECIMAL(24,6)), 2) AS DECIMAL(10,2)) AS avg_gdp_growth,
         max(year) AS newest_year
  FROM newest GROUP BY country_code, country_name
), f AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY newest_year DESC, country_name) = 1),
j AS (
  SELECT coalesce(s.country_code, f.country_code) AS country_code, s.country_code IS NOT NULL AS in_stored,
         f.country_code IS NOT NULL AS in_fresh,
         s.total_indicators IS DISTINCT FROM f.total_indicators AS d1, s.latest_gdp IS DISTINCT FROM f.latest_gdp AS d2,
         s.latest_population IS DISTINCT FROM f.latest_population AS d3, s.avg_gdp_growth IS DISTINCT FROM f.avg_gdp_growth AS d4
  FROM stored_summary s FULL OUTER JOIN f ON s.country_code = f.country_code
)
SELECT country_code,
       list_filter(['total_indicators', 'latest_gdp', 'latest_population', 'avg_gdp_growth'],
                   lambda x, i: NOT (in_stored AND in_fresh) OR [d1, d2, d3, d4][i]) AS drifted_fields,
       in_stored, in_fresh
FROM j WHERE NOT (in_stored AND in_fresh) OR d1 OR d2 OR d3 OR d4
