-- Every data line, whether it is valid, and whether it is the first valid line of its key.
SELECT target_table, file_name, line_no, f, coalesce(n_faults = 0, false) AS is_valid,
       is_valid AND 1 = row_number() OVER (
           PARTITION BY target_table, key_value, is_valid ORDER BY file_name, line_no) AS is_first
FROM (${split_lines})
LEFT JOIN (SELECT file_name, line_no, count(rule_name) AS n_faults,
                  max(field) FILTER (position = 1) AS key_value
           FROM (${checked_fields}) GROUP BY ALL) USING (file_name, line_no)
