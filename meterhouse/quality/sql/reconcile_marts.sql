SELECT count(*) AS star_rows, count(price) AS snowflake_rows,
       round(sum(cost_usd), 2)::DECIMAL(20, 2) AS star_cost,
       round(sum(cost_usd) FILTER (price IS NOT NULL), 2)::DECIMAL(20, 2) AS snowflake_cost
FROM (${star_facts})
LEFT JOIN (${billing_tiers}) USING (billing_tier)
HAVING star_rows <> snowflake_rows OR star_cost IS DISTINCT FROM snowflake_cost
