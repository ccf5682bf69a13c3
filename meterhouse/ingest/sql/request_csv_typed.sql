SELECT * EXCLUDE (is_valid, is_first) FROM (${request_lines}) WHERE is_first
