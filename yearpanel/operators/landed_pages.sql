SELECT d.*,
  CASE WHEN http_status IS NULL THEN 'timeout'
       WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
       WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
       WHEN json_type(body) <> 'ARRAY' OR json_array_length(body) < 2 THEN 'error_envelope'
       WHEN json_type(body, '$[1]') IS DISTINCT FROM 'ARRAY' OR json_array_length(body, '$[1]') = 0 THEN 'empty'
       ELSE 'ok' END AS outcome,
  CASE WHEN json_valid(body) THEN body END AS jbody
FROM (SELECT DISTINCT * FROM api_responses) d
