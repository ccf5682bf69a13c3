SELECT user_id, request_timestamp::DATE AS usage_date, rate_limit_rpm, max(recent) AS peak_load,
       count(*) AS n_over, count(*) FILTER (http_status = 429) AS n_throttled,
       min(request_timestamp) AS first_over_at
FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(request_timestamp)
                               RANGE 59999999 PRECEDING) AS recent
      FROM api_requests JOIN api_users USING (user_id) JOIN (${billing_tiers}) USING (billing_tier))
WHERE recent > rate_limit_rpm
GROUP BY ALL
