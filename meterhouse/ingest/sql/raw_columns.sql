-- The columns of the five raw tables, in file order. A number stands for text of that length.
SELECT target_table, generate_subscripts(names, 1)::INT AS position, len(names) AS width,
       unnest(names) AS column_name, unnest(kinds) AS kind
FROM (VALUES
    ('api_requests',
     ['request_id', 'user_id', 'model_id', 'endpoint_path', 'request_timestamp', 'latency_ms',
      'tokens_input', 'tokens_output', 'tokens_total', 'cost_usd', 'http_status', 'safety_flag'],
     ['20', '20', '50', '100', 'timestamp', 'latency', 'int', 'int', 'int', 'cost', 'smallint',
      'boolean']),
    ('api_users',
     ['user_id', 'billing_tier', 'company_name', 'industry', 'signup_date', 'region'],
     ['20', '20', '200', '100', 'date', '50']),
    ('api_models',
     ['model_id', 'model_family', 'cost_per_input_token', 'cost_per_output_token',
      'context_window_k', 'is_active'],
     ['50', '50', 'price', 'price', 'int', 'boolean']),
    ('api_endpoints', ['endpoint_path', 'api_version', 'is_deprecated'], ['100', '10', 'boolean']),
    ('calendar_days',
     ['date_key', 'full_date', 'day_of_week', 'is_weekend', 'week_of_year', 'month_name',
      'quarter', 'year'],
     ['bigint', 'date', '10', 'boolean', 'smallint', '10', '5', 'smallint'])
) AS declared (target_table, names, kinds)
