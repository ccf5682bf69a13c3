SELECT facts.industry AS user_industry, companies.industry AS company_industry,
       price IS NOT NULL AS in_snowflake, count(DISTINCT user_id) AS n_users,
       count(*) AS n_requests, sum(cost_usd)::DECIMAL(22, 6) AS total_cost_usd
FROM (${star_facts}) AS facts
JOIN (${dim_companies}) AS companies USING (company_name)
LEFT JOIN (${billing_tiers}) USING (billing_tier)
GROUP BY ALL
