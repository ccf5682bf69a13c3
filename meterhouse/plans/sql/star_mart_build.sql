SELECT request_id, md5(user_id) AS user_key, md5(model_id) AS model_key, date_key,
       md5(endpoint_path) AS endpoint_key, latency_ms, tokens_input, tokens_output, tokens_total,
       cost_usd, http_status, safety_flag, request_timestamp
FROM (${star_facts})
