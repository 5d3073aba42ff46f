SELECT a.country_code, a.year, a.country_name, a.value AS a_value, b.value AS b_value
FROM stored_indicators a JOIN stored_indicators b ON a.country_code = b.country_code AND a.year = b.year
WHERE a.indicator_code = 'NE.EXP.GNFS.ZS' AND b.indicator_code = 'NE.IMP.GNFS.ZS'
