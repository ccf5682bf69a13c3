SELECT segment_type, segment, count(DISTINCT user_id) AS mau,
       least(greatest(round_even(count(*) / (mau * count(DISTINCT date_key)), 0), 1), 100)::INT
           AS requests_per_user_day,
       least(greatest(50 * round_even(avg(tokens_input) / 50, 0), 50), 10000)::INT
           AS avg_input_tokens,
       least(greatest(50 * round_even(avg(tokens_output) / 50, 0), 50), 10000)::INT
           AS avg_output_tokens,
       model_mix, count(*) AS n_requests, count(DISTINCT date_key) AS window_days
FROM (${segment_facts})
JOIN (SELECT segment_type, segment,
             string_agg(model_id || '=' || pct, ',' ORDER BY model_id) AS model_mix
      FROM (${segment_mixes}) GROUP BY ALL) USING (segment_type, segment)
WHERE segment_type <> 'user'
GROUP BY segment_type, segment, model_mix
