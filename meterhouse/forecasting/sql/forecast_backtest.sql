WITH actual AS (
    SELECT industry, 1 + floor((request_timestamp::DATE - DATE '2025-12-01') / 30)::INT AS month,
           count(DISTINCT user_id) AS users, count(*) AS requests,
           count(DISTINCT date_key) AS n_days,
           sum(tokens_input) + sum(tokens_output) AS tokens,
           least(greatest(round_even(requests / (users * n_days), 0), 1), 100)::INT AS rate,
           least(greatest(50 * round_even(avg(tokens_input) / 50, 0), 50), 10000)::INT
           + least(greatest(50 * round_even(avg(tokens_output) / 50, 0), 50), 10000)::INT AS size
    FROM (${star_facts})
    GROUP BY 1, 2)
SELECT industry, month, (planned.users * grown // base)::BIGINT AS forecast_users,
       forecast_users * planned.rate * 30 AS forecast_requests,
       forecast_requests * planned.size AS forecast_tokens,
       coalesce(actual.users, 0) AS actual_users, coalesce(actual.requests, 0) AS actual_requests,
       coalesce(actual.tokens, 0)::BIGINT AS actual_tokens,
       forecast_tokens / nullif(actual_tokens, 0) AS token_ratio
FROM (SELECT * EXCLUDE (month), unnest((${forecast_months}), recursive := true)
      FROM actual WHERE month = 1) AS planned
LEFT JOIN actual USING (industry, month)
WHERE month <= 3
