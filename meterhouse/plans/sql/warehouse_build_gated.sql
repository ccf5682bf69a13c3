WITH statuses AS (
    SELECT 'stg_api_requests' AS table_name, http_status FROM api_requests
    UNION ALL SELECT 'fct_api_requests', http_status FROM (${star_facts})
    UNION ALL SELECT 'fct_api_requests_sf', http_status FROM (${snowflake_facts})),
accounts AS (
    SELECT unnest(['stg_users', 'dim_users']) AS table_name, billing_tier, region FROM api_users
    UNION ALL SELECT 'dim_users_sf', NULL, region FROM (${dim_users_snowflake}))
SELECT table_name, check_name, count(*) AS n_failures
FROM (SELECT table_name, 'accepted_http_status' AS check_name FROM statuses
      WHERE http_status NOT IN (200, 401, 429, 500)
      UNION ALL
      SELECT table_name, 'accepted_billing_tier' FROM accounts
      WHERE billing_tier NOT IN ('Free', 'Starter', 'Pro', 'Enterprise')
      UNION ALL
      SELECT table_name, 'accepted_region' FROM accounts
      WHERE region NOT IN ('us-east', 'us-west', 'eu-west', 'eu-central', 'ap-southeast',
                           'ap-northeast')
      UNION ALL SELECT 'fct_api_requests', 'cost_reconciles' FROM (${reconcile_cost})
      UNION ALL SELECT 'fct_api_requests', 'marts_agree' FROM (${reconcile_marts}))
GROUP BY ALL
