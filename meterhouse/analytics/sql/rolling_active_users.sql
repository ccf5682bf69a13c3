SELECT full_date, count(DISTINCT user_id) FILTER (active_on = full_date) AS dau,
       count(DISTINCT user_id) FILTER (active_on > full_date - 7) AS wau,
       count(DISTINCT user_id) AS mau, dau / nullif(mau, 0) AS stickiness
FROM calendar_days
LEFT JOIN (SELECT DISTINCT user_id, request_timestamp::DATE AS active_on FROM api_requests)
    ON active_on BETWEEN full_date - 29 AND full_date
GROUP BY full_date
