-- uses: landed_records
SELECT * FROM landed_records WHERE value IS NOT NULL
