SELECT industry, count(*) AS n_events, count(DISTINCT user_id) AS mau,
       count(DISTINCT request_timestamp::DATE) AS window_days,
       least(greatest(round_even(n_events / (mau * window_days), 0), 1), 100)::INT
           AS requests_per_user_day,
       least(greatest(50 * round_even(avg(tokens_input) / 50, 0), 50), 10000)::INT
           AS avg_input_tokens,
       least(greatest(50 * round_even(avg(tokens_output) / 50, 0), 50), 10000)::INT
           AS avg_output_tokens
FROM (SELECT DISTINCT * FROM request_events)
JOIN api_users USING (user_id)
WHERE request_timestamp IS NOT NULL AND tokens_input IS NOT NULL AND tokens_output IS NOT NULL
GROUP BY industry
