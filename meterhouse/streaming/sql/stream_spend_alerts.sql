WITH totals AS (
    SELECT user_id, strftime(request_timestamp, '%Y%m')::INT AS month_key, event_id, received_at,
           sum(cost_usd)
               OVER (PARTITION BY user_id, month_key ORDER BY received_at, event_id) AS total
    FROM (${priced_events})
    WHERE user_id IS NOT NULL AND request_timestamp IS NOT NULL)
SELECT user_id, month_key, threshold_usd, event_id, received_at, total::DECIMAL(22, 6) AS spend_usd
FROM (SELECT *, unnest([0.1, 1, 10, 100])::DECIMAL(10, 2) AS threshold_usd FROM totals)
WHERE total >= threshold_usd
QUALIFY row_number() OVER (
    PARTITION BY user_id, month_key, threshold_usd ORDER BY received_at, event_id) = 1
