WITH marked AS (
    SELECT *, request_timestamp - INTERVAL 30 MINUTE > lag(request_timestamp)
               OVER (PARTITION BY user_id ORDER BY request_timestamp) AS is_new
    FROM (${on_time_events})
    WHERE user_id IS NOT NULL)
SELECT user_id, min(request_timestamp) AS started_at, max(request_timestamp) AS ended_at,
       count(*) AS n_events, count(*) FILTER (http_status <> 200) AS n_errors,
       (coalesce(sum(tokens_input), 0) + coalesce(sum(tokens_output), 0))::BIGINT AS total_tokens
FROM (SELECT *, count(*) FILTER (is_new)
                    OVER (PARTITION BY user_id ORDER BY request_timestamp) AS session_no
      FROM marked)
GROUP BY user_id, session_no
