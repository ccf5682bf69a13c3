SELECT user_id, total_cost_usd, row_number() OVER costliest AS cost_rank,
       cume_dist() OVER costliest AS user_share,
       (sum(total_cost_usd) OVER costliest)::DOUBLE / nullif(sum(total_cost_usd) OVER (), 0)
           AS cumulative_cost_share
FROM (SELECT user_id, sum(cost_usd)::DECIMAL(22, 6) AS total_cost_usd
      FROM api_requests GROUP BY ALL)
WINDOW costliest AS (ORDER BY total_cost_usd DESC, user_id)
