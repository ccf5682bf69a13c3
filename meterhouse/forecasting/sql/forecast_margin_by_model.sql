SELECT scenario_id, model_id,
       pct / 100 * sum(tokens_in * cost_per_input_token + tokens_out * cost_per_output_token)
           AS token_cost_usd,
       pct / 100 * sum(overhead) AS overhead_usd, pct / 100 * sum(earned) AS revenue_usd,
       if(revenue_usd > 0, 100 * (revenue_usd - token_cost_usd - overhead_usd) / revenue_usd, 0)
           AS gross_margin_pct
FROM (${exact_projection})
JOIN (${scenario_mix}) USING (scenario_id)
JOIN (${catalog_active}) USING (model_id)
WHERE pct > 0
GROUP BY scenario_id, model_id, pct
