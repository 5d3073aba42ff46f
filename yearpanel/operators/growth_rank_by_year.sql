-- uses: clean_rows
SELECT year, country_code, value, CAST(rank() OVER (PARTITION BY year ORDER BY value DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY year) AS economies
FROM clean_rows WHERE indicator_code = 'NY.GDP.MKTP.KD.ZG'
