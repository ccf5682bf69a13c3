SELECT segment AS company_name,
       * EXCLUDE (segment_type, segment, total_input_tokens, total_output_tokens)
FROM (${segment_forecasts})
WHERE segment_type = 'company'
