SELECT DISTINCT * FROM api_responses
