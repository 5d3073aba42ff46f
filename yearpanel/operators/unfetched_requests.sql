SELECT e.economy_code AS country_code, c.indicator_code FROM economies e CROSS JOIN indicator_catalog c
WHERE NOT EXISTS (SELECT 1 FROM api_responses r WHERE r.country_code = e.economy_code AND r.indicator_code = c.indicator_code)
