SELECT date_trunc('hour', request_timestamp) AS hour_start, model_id, count(*) AS n_events,
       count(*) FILTER (http_status <> 200) AS n_errors, sum(tokens_in)::BIGINT AS tokens_input,
       sum(tokens_out)::BIGINT AS tokens_output,
       sum(tokens_in * cost_per_input_token + tokens_out * cost_per_output_token)::DECIMAL(32, 10)
           AS cost_usd
FROM (SELECT *, coalesce(tokens_input, 0)::BIGINT AS tokens_in,
             coalesce(tokens_output, 0)::BIGINT AS tokens_out
      FROM (${on_time_events}))
JOIN api_models USING (model_id)
GROUP BY ALL
