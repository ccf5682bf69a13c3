WITH listed AS (
    SELECT * FROM (${priced_catalog_lines})
    QUALIFY line_no = max(line_no) OVER (PARTITION BY model_id))
SELECT model_id,
       CASE WHEN w.model_id IS NULL THEN 'catalog_only'
            WHEN c.model_id IS NULL THEN 'warehouse_only'
            WHEN w.cost_per_input_token <> c.cost_per_input_token
              OR w.cost_per_output_token <> c.cost_per_output_token THEN 'changed'
            ELSE 'same' END AS drift,
       count(request_id) AS n_requests, coalesce(sum(cost_usd), 0)::DECIMAL(22, 6) AS billed_usd,
       sum(coalesce(tokens_input, 0) * w.cost_per_input_token::DECIMAL(24, 10)
           + coalesce(tokens_output, 0) * w.cost_per_output_token::DECIMAL(24, 10)
          )::DECIMAL(32, 10) AS warehouse_usd,
       sum(coalesce(tokens_input, 0) * c.cost_per_input_token::DECIMAL(24, 10)
           + coalesce(tokens_output, 0) * c.cost_per_output_token::DECIMAL(24, 10)
          )::DECIMAL(32, 10) AS catalog_usd
FROM api_models AS w
FULL JOIN listed AS c USING (model_id)
LEFT JOIN api_requests USING (model_id)
GROUP BY 1, 2
