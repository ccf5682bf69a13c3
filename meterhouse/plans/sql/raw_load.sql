SELECT target_table, file_name, count(line_no) AS n_lines,
       count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (is_valid AND NOT is_first) AS n_repeated_keys,
       n_invalid + n_repeated_keys = 0 AS loaded, if(loaded, n_lines, 0) AS n_loaded
FROM (SELECT DISTINCT target_table, file_name
      FROM landing_lines SEMI JOIN (${raw_columns}) USING (target_table))
LEFT JOIN (${screened_lines}) USING (target_table, file_name)
GROUP BY target_table, file_name
