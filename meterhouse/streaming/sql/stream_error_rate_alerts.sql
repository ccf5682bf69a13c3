SELECT model_id, window_start, count(*) AS n_events,
       count(*) FILTER (http_status BETWEEN 500 AND 599) AS n_errors,
       n_errors / n_events AS error_rate
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, request_timestamp)
                - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM (${on_time_events}))
WHERE model_id IS NOT NULL AND http_status IS NOT NULL
GROUP BY model_id, window_start
HAVING n_events >= 5 AND 5 * n_errors >= n_events
