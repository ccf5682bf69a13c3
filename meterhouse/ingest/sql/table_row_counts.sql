SELECT 'api_requests' AS table_name, count(*) AS n_rows FROM api_requests
UNION ALL SELECT 'api_users', count(*) FROM api_users
UNION ALL SELECT 'api_models', count(*) FROM api_models
UNION ALL SELECT 'api_endpoints', count(*) FROM api_endpoints
UNION ALL SELECT 'calendar_days', count(*) FROM calendar_days
