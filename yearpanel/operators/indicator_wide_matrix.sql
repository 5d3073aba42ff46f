-- uses: clean_rows
SELECT country_code, year,
       max(CASE WHEN indicator_code = 'NY.GDP.MKTP.CD' THEN value END) AS gdp,
       max(CASE WHEN indicator_code = 'NY.GDP.PCAP.CD' THEN value END) AS gdp_per_capita,
       max(CASE WHEN indicator_code = 'NY.GDP.MKTP.KD.ZG' THEN value END) AS gdp_growth,
       max(CASE WHEN indicator_code = 'SP.POP.TOTL' THEN value END) AS population,
       max(CASE WHEN indicator_code = 'FP.CPI.TOTL.ZG' THEN value END) AS inflation,
       max(CASE WHEN indicator_code = 'SL.UEM.TOTL.ZS' THEN value END) AS unemployment,
       max(CASE WHEN indicator_code = 'NE.EXP.GNFS.ZS' THEN value END) AS exports,
       max(CASE WHEN indicator_code = 'NE.IMP.GNFS.ZS' THEN value END) AS imports
FROM clean_rows WHERE indicator_code IN ('NY.GDP.MKTP.CD', 'NY.GDP.PCAP.CD', 'NY.GDP.MKTP.KD.ZG', 'SP.POP.TOTL', 'FP.CPI.TOTL.ZG', 'SL.UEM.TOTL.ZS', 'NE.EXP.GNFS.ZS', 'NE.IMP.GNFS.ZS') GROUP BY country_code, year
