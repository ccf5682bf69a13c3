SELECT facts.*, company_key, billing_tier_key
FROM (${star_mart_build}) AS facts
JOIN (${dim_users_snowflake}) USING (user_key)
