SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS n_deliveries,
       count(DISTINCT event_id) AS n_events,
       count(DISTINCT event_id) FILTER (lag_micros IS NULL) AS n_untimed,
       count(DISTINCT event_id) FILTER (lag_micros < 0) AS n_future,
       count(DISTINCT event_id) FILTER (lag_micros > 86400000000) AS n_late,
       max(lag_micros // 1000000) FILTER (lag_micros >= 0) AS max_lag_seconds,
       max(max(request_timestamp) FILTER (lag_micros >= 0))
           OVER (ORDER BY received_hour) AS newest_request
FROM (SELECT *, epoch_us(received_at) - epoch_us(request_timestamp) AS lag_micros
      FROM request_events)
GROUP BY received_hour
