-- Twelve months of each usable scenario, with money as exact decimals.
SELECT scenario_id, month, (mau * grown // base)::BIGINT AS users,
       users * requests_per_user_day * 30 AS requests,
       requests::HUGEINT * avg_input_tokens AS tokens_in,
       requests::HUGEINT * avg_output_tokens AS tokens_out,
       infra_overhead * overhead_factor AS overhead,
       tokens_in * price_in + tokens_out * price_out + overhead AS spent,
       users::HUGEINT * revenue_per_user_month AS earned,
       if(earned > 0, 100 * (earned - spent)::DOUBLE / earned, 0) AS margin
FROM (SELECT *, unnest((${forecast_months}), recursive := true) FROM forecast_scenarios)
JOIN (SELECT scenario_id, sum(pct * 0.01 * cost_per_input_token) AS price_in,
             sum(pct * 0.01 * cost_per_output_token) AS price_out
      FROM (${scenario_mix}) JOIN (${catalog_active}) USING (model_id)
      GROUP BY ALL) USING (scenario_id)
