WITH tiers AS (${billing_tiers}),
paid AS (
    SELECT company_name, month_key, count(*) AS subscribers, sum(price) AS revenue
    FROM api_users JOIN tiers USING (billing_tier)
    JOIN (SELECT DISTINCT date_key // 100 AS month_key FROM calendar_days)
        ON month_key >= strftime(signup_date, '%Y%m')::INT
    GROUP BY ALL),
used AS (
    SELECT company_name, date_key // 100 AS month_key, count(*) AS requests, sum(cost_usd) AS spent
    FROM (${star_facts}) JOIN tiers USING (billing_tier)
    GROUP BY ALL)
SELECT company_name, month_key::INT AS month_key, coalesce(subscribers, 0) AS n_subscribers,
       coalesce(revenue, 0)::DECIMAL(20, 2) AS revenue_usd, coalesce(requests, 0) AS n_requests,
       coalesce(spent, 0)::DECIMAL(22, 6) AS cost_usd,
       if(revenue > 0, 100 * (revenue_usd - cost_usd)::DOUBLE / revenue, 0) AS gross_margin_pct
FROM paid FULL JOIN used USING (company_name, month_key)
