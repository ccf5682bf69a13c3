SELECT grouping(f.industry, f.billing_tier, f.region, f.model_family)::INT AS rolled_up,
       coalesce(f.industry, 'ALL') AS industry, coalesce(f.billing_tier, 'ALL') AS billing_tier,
       coalesce(f.region, 'ALL') AS region, coalesce(f.model_family, 'ALL') AS model_family,
       count(*) AS n_requests, count(DISTINCT user_id) AS n_users,
       sum(cost_usd)::DECIMAL(22, 6) AS total_cost_usd
FROM (${star_facts}) AS f
GROUP BY CUBE (f.industry, f.billing_tier, f.region, f.model_family)
HAVING count(*) > 0
