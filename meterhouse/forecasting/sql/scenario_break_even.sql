SELECT scenario_id, min(month) FILTER (earned >= spent) AS first_profitable_month,
       min(month) FILTER (deficit <= 0) AS payback_month,
       greatest(max(deficit), 0)::DOUBLE AS peak_deficit_usd,
       sum(spent)::DOUBLE / nullif(sum(users), 0) AS break_even_price_usd
FROM (SELECT *, sum(spent - earned) OVER (PARTITION BY scenario_id ORDER BY month) AS deficit
      FROM (${exact_projection}))
GROUP BY scenario_id
