-- uses: clean_rows
SELECT * FROM clean_rows
