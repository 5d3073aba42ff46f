-- uses: landed_records
SELECT * FROM landed_records
