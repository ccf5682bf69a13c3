-- Twelve months from each observed baseline.
SELECT segment_type, segment, month, (mau * grown // base)::BIGINT AS active_users,
       active_users * requests_per_user_day * 30 AS monthly_requests,
       monthly_requests::DOUBLE * (avg_input_tokens + avg_output_tokens) AS total_tokens,
       monthly_requests::DOUBLE * avg_input_tokens AS total_input_tokens,
       monthly_requests::DOUBLE * avg_output_tokens AS total_output_tokens,
       total_input_tokens * price_in + total_output_tokens * price_out AS token_cost_usd,
       token_cost_usd + 8000 * overhead_factor AS cost_usd,
       49 * active_users::DOUBLE AS revenue_usd,
       100 * (revenue_usd - cost_usd) / revenue_usd AS gross_margin_pct
FROM (SELECT *, unnest((${forecast_months}), recursive := true) FROM (${usage_baseline}))
JOIN (SELECT segment_type, segment, sum(pct / 100 * cost_per_input_token) AS price_in,
             sum(pct / 100 * cost_per_output_token) AS price_out
      FROM (${segment_mixes}) JOIN (${catalog_active}) USING (model_id)
      GROUP BY ALL) USING (segment_type, segment)
