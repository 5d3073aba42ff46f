-- uses: landed_records
SELECT count(*) AS rows_extracted, count(*) > 0 AS has_data FROM landed_records WHERE value IS NOT NULL
