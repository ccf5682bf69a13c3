SELECT company_industry AS industry, sum(cost_usd)::DECIMAL(22, 6) AS total_cost_usd
FROM (${snowflake_facts})
GROUP BY company_industry
