SELECT table_name, column_name, key_value, count(*) AS n_rows
FROM (SELECT 'request_events', 'event_id', event_id::VARCHAR FROM request_events
      UNION ALL SELECT 'request_events', 'request_id', request_id FROM request_events
      UNION ALL SELECT 'user_changes', 'change_id', change_id::VARCHAR FROM user_changes
      UNION ALL SELECT 'model_catalog', 'model_id', model_id FROM model_catalog
     ) AS held (table_name, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
