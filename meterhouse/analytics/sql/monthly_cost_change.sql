WITH cells AS (
    SELECT industry, date_trunc('month', request_timestamp) AS month_start, model_id,
           count(*) AS n, sum(cost_usd) AS spent
    FROM (${star_facts})
    GROUP BY ALL),
earlier AS (SELECT * REPLACE (month_start + INTERVAL 1 MONTH AS month_start) FROM cells)
SELECT industry, strftime(month_start, '%Y%m')::INT AS month_key,
       old_spent::DECIMAL(22, 6) AS previous_cost_usd,
       sum(cells.spent)::DECIMAL(22, 6) AS total_cost_usd,
       (sum(cells.n) / old_n - 1) * old_spent AS volume_effect_usd,
       sum(coalesce(cells.n / earlier.n * earlier.spent, cells.spent))
           - sum(cells.n) / old_n * old_spent AS mix_effect_usd,
       coalesce(sum(cells.spent - cells.n / earlier.n * earlier.spent), 0) AS size_effect_usd
FROM cells
JOIN (SELECT industry, month_start, sum(n) AS old_n, sum(spent) AS old_spent
      FROM earlier GROUP BY ALL) USING (industry, month_start)
LEFT JOIN earlier USING (industry, month_start, model_id)
GROUP BY industry, month_start, old_n, old_spent
