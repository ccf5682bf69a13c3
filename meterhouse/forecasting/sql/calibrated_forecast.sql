SELECT * EXCLUDE (segment_type, segment, token_cost_usd)
FROM (${segment_forecasts})
WHERE segment_type = 'all'
