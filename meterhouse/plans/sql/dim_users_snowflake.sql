SELECT md5(user_id) AS user_key, user_id, md5(company_name) AS company_key,
       md5(billing_tier) AS billing_tier_key, signup_date, region
FROM api_users
JOIN (${billing_tiers}) USING (billing_tier)
