-- uses: landed_records
SELECT response_id, pos, run_id, country_code, indicator_code, year, value, extracted_at FROM landed_records
