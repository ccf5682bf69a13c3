WITH daily AS (
    SELECT company_name, request_timestamp::DATE AS usage_date,
           sum(cost_usd)::DECIMAL(22, 6) AS day_cost_usd
    FROM api_requests JOIN api_users USING (user_id)
    GROUP BY ALL)
SELECT today.company_name, today.usage_date, today.day_cost_usd,
       avg(coalesce(past.day_cost_usd, 0))::DOUBLE AS history_mean,
       stddev_pop(coalesce(past.day_cost_usd, 0)) AS history_stddev
FROM (SELECT *, unnest(range(1, 29))::INT AS days_ago FROM daily) AS today
LEFT JOIN daily AS past
    ON past.company_name = today.company_name AND past.usage_date = today.usage_date - days_ago
GROUP BY ALL
HAVING count(past.usage_date) >= 7
   AND today.day_cost_usd > history_mean + 3 * history_stddev + 1e-12
