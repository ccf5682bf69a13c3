-- Landed request lines under the table's types.
SELECT f[1] AS request_id, f[2] AS user_id, f[3] AS model_id, f[4] AS endpoint_path,
       try_cast(trim(f[5]) AS TIMESTAMP) AS request_timestamp,
       try_cast(f[6] AS DECIMAL(10, 1)) AS latency_ms, try_cast(f[7] AS INT) AS tokens_input,
       try_cast(f[8] AS INT) AS tokens_output, try_cast(f[9] AS INT) AS tokens_total,
       try_cast(f[10] AS DECIMAL(12, 6)) AS cost_usd, try_cast(f[11] AS SMALLINT) AS http_status,
       lower(trim(f[12]))[1] IN ('t', 'y', '1') AS safety_flag,
       file_name, line_no, is_valid, is_first
FROM (${screened_lines})
WHERE target_table = 'api_requests'
