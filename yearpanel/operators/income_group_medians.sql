-- uses: latest_rows
SELECT e.income_group, l.indicator_code, count(*) AS economies, median(l.value) AS median_latest
FROM latest_rows l JOIN economies e ON l.country_code = e.economy_code
WHERE NOT e.is_aggregate AND e.income_group IS NOT NULL GROUP BY ALL
