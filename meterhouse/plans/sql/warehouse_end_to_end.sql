WITH loaded AS (SELECT * FROM (${screened_lines}) WHERE is_first),
api_requests AS (${request_csv_typed}),
api_users AS (SELECT * EXCLUDE (file_name, line_no) FROM (${user_csv_typed})),
api_models AS (SELECT f[1] AS model_id FROM loaded WHERE target_table = 'api_models'),
api_endpoints AS (SELECT f[1] AS endpoint_path FROM loaded WHERE target_table = 'api_endpoints'),
calendar_days AS (
    SELECT try_cast(f[1] AS BIGINT) AS date_key FROM loaded WHERE target_table = 'calendar_days'),
star AS (${star_facts})
SELECT question, group_value, count(*) AS n_requests,
       sum(cost_usd)::DECIMAL(22, 6) AS total_cost_usd
FROM (SELECT 'model' AS question, model_id AS group_value, cost_usd FROM star
      UNION ALL SELECT 'industry_star', industry, cost_usd FROM star
      UNION ALL SELECT 'industry_snowflake', company_industry, cost_usd FROM (${snowflake_facts}))
GROUP BY ALL
