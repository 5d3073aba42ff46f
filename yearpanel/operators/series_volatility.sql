-- uses: yoy_rows
SELECT country_code, indicator_code, count(*) AS changes, avg(yoy_change) AS mean_change,
       stddev_pop(yoy_change) AS volatility
FROM yoy_rows WHERE year >= year(current_date) - 10
GROUP BY ALL HAVING count(*) >= 2
