WITH entries AS (
    SELECT scenario_id, unnest(model_mix, recursive := true) FROM forecast_scenarios),
incomplete AS (
    SELECT scenario_id FROM entries WHERE model_id IS NULL OR pct IS NULL
    UNION SELECT scenario_id FROM forecast_scenarios WHERE model_mix IS NULL),
complete AS (SELECT * FROM entries ANTI JOIN incomplete USING (scenario_id)),
inputs AS (
    SELECT scenario_id,
           unnest(['mau', 'requests_per_user_day', 'avg_input_tokens', 'avg_output_tokens',
                   'revenue_per_user_month', 'infra_overhead']) AS subject,
           unnest([mau, requests_per_user_day, avg_input_tokens, avg_output_tokens,
                   revenue_per_user_month, infra_overhead]) AS given,
           unnest([10, 1, 50, 50, 0, 0]) AS low,
           unnest([1000000, 100, 10000, 10000, 1000, 500000]) AS high
    FROM forecast_scenarios)
SELECT *, rule_name <> 'out_of_range' AS blocking
FROM (SELECT scenario_id, 'missing' AS rule_name, subject FROM inputs WHERE given IS NULL
      UNION SELECT scenario_id, 'missing', 'model_mix' FROM incomplete
      UNION SELECT scenario_id, 'out_of_range', subject FROM inputs
            WHERE given NOT BETWEEN low AND high
      UNION SELECT scenario_id, 'out_of_range', 'model_mix' FROM complete
            WHERE pct NOT BETWEEN 0 AND 100
      UNION SELECT scenario_id, 'unknown_model', model_id
            FROM complete ANTI JOIN (${catalog_active}) USING (model_id)
      UNION SELECT scenario_id, 'mix_total', 'model_mix' FROM complete
            GROUP BY scenario_id HAVING sum(pct) <> 100
      UNION SELECT scenario_id, 'mix_total', 'model_mix' FROM forecast_scenarios
            WHERE len(model_mix) = 0)
