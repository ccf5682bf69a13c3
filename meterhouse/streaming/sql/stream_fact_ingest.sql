SELECT request_id, event_id, md5(user_id) AS user_key, md5(model_id) AS model_key, date_key,
       md5(endpoint_path) AS endpoint_key, latency_ms, tokens_input, tokens_output, tokens_total,
       cost_usd, http_status, safety_flag, request_timestamp
FROM (${priced_events})
JOIN api_users USING (user_id)
JOIN api_endpoints USING (endpoint_path)
JOIN calendar_days ON date_key = strftime(request_timestamp, '%Y%m%d')::BIGINT
WHERE request_id || latency_ms || http_status || safety_flag IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC, event_id DESC) = 1
