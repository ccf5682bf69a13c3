-- Every field of every well-formed line, with the rule that it breaks, if any.
SELECT target_table, file_name, line_no, position, column_name,
       CASE WHEN kind = 'bigint' THEN try_cast(bare AS BIGINT)::VARCHAR ELSE field END AS field,
       CASE
           WHEN field = '' THEN 'not_null'
           WHEN length(field) > try_cast(kind AS INT) THEN 'too_long'
           WHEN NOT CASE kind
               WHEN 'smallint' THEN is_whole AND try_cast(bare AS SMALLINT) IS NOT NULL
               WHEN 'int' THEN is_whole AND try_cast(bare AS INT) IS NOT NULL
               WHEN 'bigint' THEN is_whole AND try_cast(bare AS BIGINT) IS NOT NULL
               WHEN 'latency' THEN is_number AND try_cast(bare AS DECIMAL(10, 1)) IS NOT NULL
               WHEN 'cost' THEN is_number AND try_cast(bare AS DECIMAL(12, 6)) IS NOT NULL
               WHEN 'price' THEN is_number AND try_cast(bare AS DECIMAL(12, 10)) IS NOT NULL
               WHEN 'date' THEN length(bare) = 10 AND has_day
               WHEN 'timestamp' THEN has_day
                   AND regexp_full_match(bare[11:], ' ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
               WHEN 'boolean' THEN
                   lower(bare) IN ('true', 'false', 't', 'f', 'yes', 'no', 'y', 'n', '1', '0')
           END THEN 'bad_type'
       END AS rule_name
FROM (SELECT *, f[position] AS field, trim(field, ' ') AS bare,
             regexp_full_match(bare, '[+-]?\d+') AS is_whole,
             regexp_full_match(bare, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') AS is_number,
             regexp_matches(bare, '^\d{4}-\d\d-\d\d') AND bare[:4] <> '0000'
                 AND try_cast(bare[:10] AS DATE) IS NOT NULL AS has_day
      FROM (${split_lines}) JOIN (${raw_columns}) USING (target_table)
      WHERE f IS NOT NULL)
