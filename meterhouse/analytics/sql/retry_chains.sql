WITH marked AS (
    SELECT *, coalesce(
               lag(http_status = 429 OR http_status BETWEEN 500 AND 599) OVER timeline
               AND lag(request_timestamp) OVER timeline >= request_timestamp - INTERVAL 60 SECOND
               AND lag((model_id, endpoint_path, tokens_input)) OVER timeline
                   = (model_id, endpoint_path, tokens_input), false) AS is_retry
    FROM api_requests
    WINDOW timeline AS (PARTITION BY user_id ORDER BY request_timestamp, request_id))
SELECT first(request_id ORDER BY request_timestamp, request_id) AS first_request_id, user_id,
       count(*) AS n_attempts, min(request_timestamp) AS started_at,
       max(request_timestamp) AS ended_at,
       last(http_status ORDER BY request_timestamp, request_id) AS final_status,
       (sum(cost_usd) FILTER (http_status <> 200))::DECIMAL(22, 6) AS wasted_cost_usd
FROM (SELECT *, sum((NOT is_retry)::INT)
                    OVER (PARTITION BY user_id ORDER BY request_timestamp, request_id) AS chain_no
      FROM marked)
GROUP BY user_id, chain_no
HAVING count(*) > 1
