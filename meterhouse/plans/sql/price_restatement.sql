WITH costs AS (
    SELECT request_id, user_id, r.model_id, date_key,
           if(was.model_id IS NOT NULL, cost_usd, NULL) AS old_cost_usd,
           round(tokens_input * now.cost_per_input_token::DECIMAL(24, 10)
                 + tokens_output * now.cost_per_output_token::DECIMAL(24, 10), 6)::DECIMAL(18, 6)
               AS new_cost_usd,
           was.cost_per_input_token <> now.cost_per_input_token
               OR was.cost_per_output_token <> now.cost_per_output_token AS is_repriced
    FROM api_requests AS r
    JOIN api_users USING (user_id)
    JOIN api_endpoints USING (endpoint_path)
    JOIN calendar_days ON date_key = strftime(request_timestamp, '%Y%m%d')::BIGINT
    LEFT JOIN api_models AS was ON was.model_id = r.model_id
    LEFT JOIN (${catalog_models}) AS now ON now.model_id = r.model_id)
SELECT request_id, user_id, model_id, date_key,
       CASE WHEN new_cost_usd IS NULL THEN 'dropped' WHEN old_cost_usd IS NULL THEN 'added'
            WHEN is_repriced THEN 'repriced' ELSE 'corrected' END AS reason,
       old_cost_usd, new_cost_usd,
       (coalesce(new_cost_usd, 0) - coalesce(old_cost_usd, 0))::DECIMAL(19, 6) AS adjustment_usd
FROM costs WHERE old_cost_usd IS DISTINCT FROM new_cost_usd
