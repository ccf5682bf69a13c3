SELECT model_id, model_family, cost_per_input_token, cost_per_output_token, display_label
FROM (${priced_catalog_lines})
WHERE is_active
QUALIFY line_no = max(line_no) OVER (PARTITION BY model_id)
