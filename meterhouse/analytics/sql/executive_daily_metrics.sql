SELECT *,
       (sum(total_cost_usd) OVER (PARTITION BY date_key // 100 ORDER BY date_key))::DECIMAL(22, 6)
           AS month_to_date_cost_usd
FROM (SELECT date_key, count(request_id) AS n_requests, count(DISTINCT user_id) AS n_users,
             coalesce(sum(tokens_total), 0)::BIGINT AS total_tokens,
             coalesce(sum(cost_usd), 0)::DECIMAL(22, 6) AS total_cost_usd,
             avg((http_status <> 200)::INT) AS error_rate, avg(safety_flag::INT) AS flag_rate,
             quantile_cont(latency_ms::DOUBLE, 0.95) AS latency_p95
      FROM calendar_days LEFT JOIN (${star_facts}) USING (date_key)
      GROUP BY date_key)
