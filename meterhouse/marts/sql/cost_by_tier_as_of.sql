SELECT strftime(request_timestamp, '%Y%m')::INT AS month_key,
       CASE WHEN c.user_id IS NULL THEN coalesce(u.billing_tier, '(unknown)')
            ELSE coalesce(c.billing_tier, '(closed)') END AS billing_tier,
       count(*) AS n_requests, count(DISTINCT r.user_id) AS n_users,
       sum(cost_usd)::DECIMAL(22, 6) AS total_cost_usd
FROM api_requests AS r
ASOF LEFT JOIN (${tier_changes}) AS c ON r.user_id = c.user_id AND request_timestamp >= changed_at
LEFT JOIN api_users AS u ON r.user_id = u.user_id
GROUP BY 1, 2
