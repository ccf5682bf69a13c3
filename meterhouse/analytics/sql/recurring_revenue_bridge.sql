WITH months AS (SELECT DISTINCT (date_key // 100)::INT AS month_key FROM calendar_days),
instants AS (
    SELECT month_key, is_end,
           make_date(month_key // 100, month_key % 100, 1) + to_months(is_end::INT) AS instant
    FROM months, (VALUES (false), (true)) AS ends (is_end)),
states AS (
    SELECT *, changed_at AS since FROM (${tier_changes})
    UNION ALL SELECT user_id, NULL, billing_tier, signup_date FROM api_users),
held AS (
    SELECT month_key, is_end, user_id, coalesce(price, 0) AS fee
    FROM instants JOIN states ON since < instant LEFT JOIN (${billing_tiers}) USING (billing_tier)
    QUALIFY row_number() OVER (
        PARTITION BY month_key, is_end, user_id ORDER BY changed_at DESC NULLS LAST) = 1),
fees AS (
    SELECT month_key, sum(if(NOT is_end, fee, 0)) AS a, sum(if(is_end, fee, 0)) AS b
    FROM months LEFT JOIN held USING (month_key) GROUP BY month_key, user_id)
SELECT month_key, sum(a)::DECIMAL(20, 2) AS opening_usd,
       sum(if(a = 0, b, 0))::DECIMAL(20, 2) AS new_usd,
       sum(if(0 < a AND a < b, b - a, 0))::DECIMAL(20, 2) AS upgrade_usd,
       sum(if(0 < b AND b < a, a - b, 0))::DECIMAL(20, 2) AS downgrade_usd,
       sum(if(b = 0, a, 0))::DECIMAL(20, 2) AS lost_usd,
       sum(b)::DECIMAL(20, 2) AS closing_usd, count(*) FILTER (b > 0) AS n_paying
FROM fees GROUP BY month_key
