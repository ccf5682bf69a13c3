SELECT industry, sum(cost_usd)::DECIMAL(22, 6) AS total_cost_usd FROM (${star_facts}) GROUP BY ALL
