SELECT * FROM api_requests
