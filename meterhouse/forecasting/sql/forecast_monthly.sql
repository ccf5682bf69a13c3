SELECT scenario_id, month, users AS active_users, requests AS monthly_requests,
       (tokens_in + tokens_out)::DOUBLE AS total_tokens, tokens_in::DOUBLE AS total_input_tokens,
       tokens_out::DOUBLE AS total_output_tokens, spent::DOUBLE AS cost_usd,
       earned::DOUBLE AS revenue_usd, margin AS gross_margin_pct
FROM (${exact_projection})
