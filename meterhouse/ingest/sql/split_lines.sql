-- Every data line with its unquoted fields in f, which is null if the line is malformed.
SELECT target_table, file_name, line_no,
       CASE WHEN array_to_string(pieces, '') = line_text || ',' AND len(pieces) = width THEN
           [CASE WHEN piece[1] = '"' THEN replace(piece[2:-3], '""', '"') ELSE piece[:-2] END
            FOR piece IN pieces]
       END AS f
FROM (SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",\r\n]*),') AS pieces
      FROM landing_lines WHERE line_no <> 1)
JOIN (SELECT DISTINCT target_table, width FROM (${raw_columns})) USING (target_table)
