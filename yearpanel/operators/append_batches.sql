-- uses: landed_records
SELECT 'stored' AS source, country_code, indicator_code, year, CAST(value AS DOUBLE) AS value, extracted_at FROM stored_indicators
UNION ALL
SELECT 'fetched', country_code, indicator_code, year, value, extracted_at FROM landed_records WHERE value IS NOT NULL
