-- uses: yoy_rows
SELECT * FROM yoy_rows
