SELECT min(request_id) AS first_request_id, user_id, model_id, request_timestamp,
       count(*) AS n_copies, (sum(cost_usd) - cost_usd)::DECIMAL(22, 6) AS overbilled_usd
FROM api_requests
GROUP BY user_id, model_id, endpoint_path, request_timestamp, latency_ms, tokens_input,
         tokens_output, tokens_total, cost_usd, http_status, safety_flag
HAVING count(*) > 1
