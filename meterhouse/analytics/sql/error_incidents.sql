WITH calls AS (
    SELECT *, date_trunc('hour', request_timestamp) AS hour_start,
           http_status BETWEEN 500 AND 599 AS is_error
    FROM api_requests),
bad_hours AS (
    SELECT model_id, hour_start,
           hour_start - to_hours(rank() OVER (PARTITION BY model_id ORDER BY hour_start)) AS run
    FROM calls
    GROUP BY model_id, hour_start
    HAVING count(*) >= 5 AND 5 * count(*) FILTER (is_error) >= count(*))
SELECT model_id, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       count(*) AS n_requests, count(*) FILTER (is_error) AS n_errors,
       count(DISTINCT user_id) FILTER (is_error) AS n_users_affected,
       (sum(cost_usd) FILTER (is_error))::DECIMAL(22, 6) AS error_cost_usd
FROM calls JOIN bad_hours USING (model_id, hour_start)
GROUP BY model_id, run
