SELECT user_id, date_trunc('minute', request_timestamp) AS minute_start, billing_tier,
       rate_limit_rpm, count(DISTINCT request_id) AS n_requests
FROM (${on_time_events})
JOIN api_users USING (user_id)
JOIN (${billing_tiers}) USING (billing_tier)
GROUP BY ALL
HAVING n_requests > rate_limit_rpm
