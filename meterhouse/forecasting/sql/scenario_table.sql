SELECT scenario_name, unnest(['m-premium', 'm-balanced', 'm-fast']) AS model_id, mau::BIGINT AS mau,
       rate AS requests_per_user_day, tokens_in AS avg_input_tokens,
       tokens_out AS avg_output_tokens, revenue::DECIMAL(10, 2) AS revenue_per_user_month,
       overhead::DECIMAL(12, 2) AS infra_overhead, unnest(percents) AS pct
FROM (VALUES ('STARTUP', 500, 5, 200, 150, 29, 2000, [5, 25, 70]),
             ('MID-MARKET', 5000, 15, 500, 350, 49, 8000, [10, 40, 50]),
             ('ENTERPRISE', 25000, 30, 1000, 600, 99, 25000, [20, 50, 30]),
             ('HYPERSCALE', 200000, 50, 2000, 1200, 149, 75000, [30, 45, 25])
     ) AS presets (scenario_name, mau, rate, tokens_in, tokens_out, revenue, overhead, percents)
UNION ALL
SELECT 'TELEMETRY (OBSERVED)', model_id, mau, requests_per_user_day, avg_input_tokens,
       avg_output_tokens, 49.00, 8000.00, pct
FROM (${usage_baseline}) JOIN (${segment_mixes}) USING (segment_type, segment)
WHERE segment_type = 'all'
