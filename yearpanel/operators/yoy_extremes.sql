-- uses: yoy_rows
SELECT indicator_code, CAST(rank AS INTEGER) AS rank, country_code, year, value, yoy_change FROM (
  SELECT *, row_number() OVER (PARTITION BY indicator_code ORDER BY abs(yoy_change) DESC, country_code, year) AS rank
  FROM yoy_rows
) WHERE rank <= 5
