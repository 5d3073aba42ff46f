SELECT economy_code, economy_name,
       CASE WHEN economy_code IN ('IND', 'CHN', 'JPN') THEN 'Asia'
            WHEN economy_code = 'USA' THEN 'North America'
            WHEN economy_code = 'BRA' THEN 'South America'
            WHEN economy_code IN ('GBR', 'DEU') THEN 'Europe' END AS continent
FROM economies
