WITH levels AS (
    SELECT *, (sum(step) OVER (PARTITION BY model_id ORDER BY instant))::BIGINT AS in_flight
    FROM (SELECT model_id, unnest([1, -1]) AS step,
                 unnest([request_timestamp,
                         request_timestamp + to_microseconds((latency_ms * 1000)::BIGINT)
                 ]) AS instant
          FROM api_requests WHERE latency_ms > 0))
SELECT model_id, date_trunc('hour', instant) AS hour_start, count(*) AS n_started,
       max(in_flight) AS peak_in_flight, first(instant ORDER BY in_flight DESC, instant) AS peak_at
FROM levels
WHERE step = 1
GROUP BY ALL
