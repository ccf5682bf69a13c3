WITH declared AS (${raw_columns}),
expected AS (
    SELECT DISTINCT target_table, file_name, column_name, position AS expected_position
    FROM landing_lines JOIN declared USING (target_table)),
found AS (
    SELECT target_table, file_name, column_name, min(position)::INT AS found_position
    FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS position
          FROM (SELECT *, string_split(replace(line_text, '"', ''), ',') AS names
                FROM landing_lines SEMI JOIN declared USING (target_table) WHERE line_no = 1))
    GROUP BY ALL)
SELECT target_table, file_name, column_name,
       CASE WHEN found_position IS NULL THEN 'missing'
            WHEN expected_position IS NULL THEN 'extra' ELSE 'moved' END AS problem,
       expected_position, found_position
FROM expected FULL JOIN found USING (target_table, file_name, column_name)
WHERE expected_position IS DISTINCT FROM found_position
