SELECT segment AS user_id, model_id, n_requests, pct
FROM (${segment_mixes})
WHERE segment_type = 'user'
