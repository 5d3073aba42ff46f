WITH f AS (SELECT indicator_code, max(fetched_at) AS newest_fetch FROM api_responses GROUP BY indicator_code)
SELECT c.indicator_code, c.last_updated, f.newest_fetch
FROM indicator_catalog c LEFT JOIN f ON c.indicator_code = f.indicator_code
WHERE f.newest_fetch IS NULL OR c.last_updated > f.newest_fetch
