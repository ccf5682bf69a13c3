SELECT scenario_id,
       sum(pct::BIGINT * CASE model_id WHEN 'm-premium' THEN 30 WHEN 'm-balanced' THEN 15
                                       WHEN 'm-fast' THEN 5 ELSE 10 END) / 1000 AS mix_weight,
       least(100, mix_weight * least(requests_per_user_day / 50, 1) * 100 / 3) AS risk_score
FROM (SELECT *, unnest(model_mix, recursive := true) FROM forecast_scenarios)
WHERE requests_per_user_day IS NOT NULL
GROUP BY scenario_id, requests_per_user_day
HAVING sum(pct) = 100 AND count(pct) = count(*) AND count(model_id) = count(*)
