-- uses: clean_rows
WITH c AS (
  SELECT CAST(count(*) FILTER (WHERE country_code IS NULL) AS BIGINT) AS null_country_code,
         CAST(count(*) FILTER (WHERE country_name IS NULL) AS BIGINT) AS null_country_name,
         CAST(count(*) FILTER (WHERE indicator_code IS NULL) AS BIGINT) AS null_indicator_code,
         CAST(count(*) FILTER (WHERE indicator_name IS NULL) AS BIGINT) AS null_indicator_name,
         CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS null_year,
         CAST(count(*) FILTER (WHERE length(country_code) > 3) AS BIGINT) AS long_country_code,
         CAST(count(*) FILTER (WHERE length(country_name) > 100) AS BIGINT) AS long_country_name,
         CAST(count(*) FILTER (WHERE length(indicator_code) > 50) AS BIGINT) AS long_indicator_code,
         CAST(count(*) FILTER (WHERE length(indicator_name) > 255) AS BIGINT) AS long_indicator_name,
         CAST(count(*) FILTER (WHERE length(period) > 20) AS BIGINT) AS long_period,
         CAST(count(*) FILTER (WHERE length(continent) > 50) AS BIGINT) AS long_continent,
         CAST(count(*) FILTER (WHERE value IS NOT NULL AND (NOT isfinite(value) OR abs(value) >= 1e18)) AS BIGINT) AS value_out_of_range,
         CAST(count(*) - count(DISTINCT (country_code, indicator_code, year)) AS BIGINT) AS duplicate_key
  FROM clean_rows
)
SELECT rule, violations, violations = 0 AS passed
FROM (UNPIVOT c ON COLUMNS(*) INTO NAME rule VALUE violations)
