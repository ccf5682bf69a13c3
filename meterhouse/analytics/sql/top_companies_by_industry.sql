SELECT industry,
       (row_number() OVER (PARTITION BY industry ORDER BY sum(cost_usd) DESC, company_name))::INT
           AS cost_rank,
       company_name, count(DISTINCT user_id) AS n_users,
       sum(cost_usd)::DECIMAL(22, 6) AS total_cost_usd,
       sum(cost_usd)::DOUBLE / nullif(sum(sum(cost_usd)) OVER (PARTITION BY industry), 0)
           AS industry_share
FROM (${star_facts})
GROUP BY industry, company_name
QUALIFY cost_rank <= 10
