-- uses: landed_records
SELECT country_code, indicator_code, max(year) AS latest_year,
       round_even(arg_max(value, (year, extracted_at, -response_id, -pos)) * 100, 0) / 100 AS latest_value
FROM landed_records WHERE value IS NOT NULL GROUP BY ALL
