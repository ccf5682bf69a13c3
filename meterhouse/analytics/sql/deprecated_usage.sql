SELECT company_name, count(*) AS n_requests, count(*) FILTER (NOT is_active) AS n_retired_model,
       count(*) FILTER (is_deprecated) AS n_deprecated_endpoint,
       count(*) FILTER (exposed) AS n_exposed,
       count(DISTINCT user_id) FILTER (exposed) AS n_exposed_users,
       (sum(cost_usd) FILTER (exposed))::DECIMAL(22, 6) AS exposed_cost_usd,
       max(request_timestamp) FILTER (exposed) AS last_exposed_at
FROM (SELECT *, NOT is_active OR is_deprecated AS exposed FROM (${star_facts}))
GROUP BY company_name
HAVING n_exposed > 0
