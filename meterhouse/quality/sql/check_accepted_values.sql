SELECT table_name, column_name, bad_value, count(*) AS n_rows
FROM (SELECT 'api_requests', 'http_status', http_status::VARCHAR FROM api_requests
      WHERE http_status NOT IN (200, 401, 429, 500)
      UNION ALL
      SELECT 'api_users', 'billing_tier', billing_tier FROM api_users
      WHERE billing_tier NOT IN ('Free', 'Starter', 'Pro', 'Enterprise')
      UNION ALL
      SELECT 'api_users', 'region', region FROM api_users
      WHERE region NOT IN ('us-east', 'us-west', 'eu-west', 'eu-central', 'ap-southeast',
                           'ap-northeast')
     ) AS found (table_name, column_name, bad_value)
GROUP BY ALL
