-- Requests that match all four dimensions, with every column of those dimensions.
SELECT *
FROM api_requests
JOIN api_users USING (user_id)
JOIN api_models USING (model_id)
JOIN api_endpoints USING (endpoint_path)
JOIN calendar_days ON date_key = strftime(request_timestamp, '%Y%m%d')::BIGINT
