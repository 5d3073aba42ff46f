-- uses: latest_rows
SELECT continent, country_code, year, value,
       100.0 * value / sum(value) OVER (PARTITION BY continent) AS share_pct,
       CAST(rank() OVER (PARTITION BY continent ORDER BY value DESC) AS INTEGER) AS rank
FROM latest_rows WHERE indicator_code = 'NY.GDP.MKTP.CD' AND continent IS NOT NULL
