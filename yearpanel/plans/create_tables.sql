SELECT 'stored_indicators' AS table_name, true AS existed, count(*) AS row_count FROM stored_indicators
UNION ALL SELECT 'stored_latest', true, count(*) FROM stored_latest
UNION ALL SELECT 'stored_yoy', true, count(*) FROM stored_yoy
UNION ALL SELECT 'stored_summary', true, count(*) FROM stored_summary
