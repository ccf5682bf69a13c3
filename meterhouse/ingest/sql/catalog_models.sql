SELECT model_id, model_family, cost_per_input_token, cost_per_output_token, context_window_k,
       is_active
FROM (${priced_catalog_lines})
WHERE model_family IS NOT NULL AND context_window_k IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY model_id)
