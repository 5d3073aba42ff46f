-- uses: latest_rows
SELECT e.region_name, l.indicator_code, avg(l.value) AS avg_latest, count(*) AS economies,
       max(l.year) AS newest_year, min(l.year) AS oldest_year
FROM latest_rows l JOIN economies e ON l.country_code = e.economy_code
WHERE NOT e.is_aggregate AND e.region_name IS NOT NULL GROUP BY ALL
