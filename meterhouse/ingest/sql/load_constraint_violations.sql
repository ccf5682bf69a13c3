WITH fields AS (${checked_fields})
SELECT target_table, column_name, rule_name, count(*) AS n_lines
FROM (SELECT target_table, column_name, rule_name FROM fields WHERE rule_name IS NOT NULL
      UNION ALL
      SELECT target_table, '*', 'malformed' FROM (${split_lines}) WHERE f IS NULL
      UNION ALL
      SELECT target_table, column_name, 'repeated_key' FROM fields
      WHERE position = 1 AND rule_name IS NULL
      QUALIFY row_number() OVER (PARTITION BY target_table, field) > 1)
GROUP BY ALL
