SELECT request_id, 'api_users' AS parent_table, user_id AS missing_value, cost_usd
FROM api_requests ANTI JOIN api_users USING (user_id)
UNION ALL
SELECT request_id, 'api_models', model_id, cost_usd
FROM api_requests ANTI JOIN api_models USING (model_id)
UNION ALL
SELECT request_id, 'api_endpoints', endpoint_path, cost_usd
FROM api_requests ANTI JOIN api_endpoints USING (endpoint_path)
UNION ALL
SELECT request_id, 'calendar_days', date_key::VARCHAR, cost_usd
FROM (SELECT *, strftime(request_timestamp, '%Y%m%d')::BIGINT AS date_key FROM api_requests)
ANTI JOIN calendar_days USING (date_key)
