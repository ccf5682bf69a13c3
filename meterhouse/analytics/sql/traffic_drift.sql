WITH measured AS (
    SELECT model_id, date_trunc('week', request_timestamp)::DATE AS week_start,
           unnest(['latency_ms', 'tokens_input', 'tokens_output']) AS measure,
           unnest([latency_ms::DOUBLE, tokens_input, tokens_output]) AS x
    FROM api_requests),
shares AS (
    SELECT *, count(*) FILTER (is_now) OVER pair AS n_requests,
           count(*) FILTER (NOT is_now) OVER pair AS n_previous,
           count(*) FILTER (is_now) OVER (pair ORDER BY x) AS up_to_now,
           count(*) FILTER (NOT is_now) OVER (pair ORDER BY x) AS up_to_then
    FROM (SELECT *, true AS is_now FROM measured
          UNION ALL SELECT * REPLACE (week_start + 7 AS week_start), false FROM measured)
    WINDOW pair AS (PARTITION BY model_id, week_start, measure))
SELECT model_id, week_start, measure, n_requests, n_previous,
       max(abs(up_to_now / n_requests - up_to_then / n_previous)) AS distance
FROM shares WHERE n_requests > 0 AND n_previous > 0
GROUP BY ALL
