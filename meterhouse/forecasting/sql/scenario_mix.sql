SELECT scenario_id, model_id, display_label, sum(pct)::BIGINT AS pct
FROM (SELECT scenario_id, unnest(model_mix, recursive := true) FROM forecast_scenarios)
JOIN (${catalog_active}) USING (model_id)
WHERE scenario_id NOT IN (SELECT scenario_id FROM (${scenario_violations}) WHERE blocking)
GROUP BY ALL
