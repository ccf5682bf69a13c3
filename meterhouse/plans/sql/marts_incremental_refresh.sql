WITH accounts AS (${dim_users_upsert}),
companies AS (
    SELECT company_name, industry AS company_industry FROM accounts GROUP BY company_name, industry
    QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY count(*) DESC, industry) = 1),
versions AS (
    SELECT * FROM api_requests
    UNION ALL BY NAME SELECT * FROM (${priced_events}) WHERE COLUMNS(*) IS NOT NULL),
latest AS (
    SELECT * FROM versions
    JOIN api_models USING (model_id)
    JOIN api_endpoints USING (endpoint_path)
    JOIN calendar_days ON date_key = strftime(request_timestamp, '%Y%m%d')::BIGINT
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY received_at DESC NULLS LAST, event_id DESC) = 1)
SELECT request_id, user_id, model_id, date_key, cost_usd::DECIMAL(18, 6) AS cost_usd, industry,
       if(price IS NOT NULL, company_industry, NULL) AS company_industry
FROM latest
JOIN accounts USING (user_id)
JOIN companies USING (company_name)
LEFT JOIN (${billing_tiers}) USING (billing_tier)
