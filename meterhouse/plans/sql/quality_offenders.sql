WITH statuses AS (
    SELECT 'stg_api_requests' AS table_name, request_id, http_status FROM api_requests
    UNION ALL SELECT 'fct_api_requests', request_id, http_status FROM (${star_facts})
    UNION ALL SELECT 'fct_api_requests_sf', request_id, http_status FROM (${snowflake_facts})),
accounts AS (
    SELECT unnest(['stg_users', 'dim_users']) AS table_name, user_id, billing_tier, region
    FROM api_users
    UNION ALL SELECT 'dim_users_sf', user_id, NULL, region FROM (${dim_users_snowflake}))
SELECT table_name, 'accepted_http_status' AS check_name, request_id AS row_key,
       http_status::TEXT AS bad_value
FROM statuses WHERE http_status NOT IN (200, 401, 429, 500)
UNION ALL
SELECT table_name, 'accepted_billing_tier', user_id, billing_tier FROM accounts
WHERE billing_tier NOT IN ('Free', 'Starter', 'Pro', 'Enterprise')
UNION ALL
SELECT table_name, 'accepted_region', user_id, region FROM accounts
WHERE region NOT IN ('us-east', 'us-west', 'eu-west', 'eu-central', 'ap-southeast', 'ap-northeast')
UNION ALL
SELECT 'fct_api_requests', 'cost_reconciles', request_id, cost_usd::TEXT FROM (${reconcile_cost})
UNION ALL
SELECT 'fct_api_requests', 'marts_agree', request_id, NULL
FROM (${star_facts}) ANTI JOIN (${snowflake_facts}) USING (request_id)
