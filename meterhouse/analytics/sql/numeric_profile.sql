SELECT segment_type, segment, count(*) AS n_requests,
       quantile_cont(latency_ms::DOUBLE, 0.5) AS latency_p50,
       quantile_cont(latency_ms::DOUBLE, 0.95) AS latency_p95,
       quantile_cont(latency_ms::DOUBLE, 0.99) AS latency_p99,
       median(tokens_input::DOUBLE) AS tokens_input_p50, avg(tokens_input) AS tokens_input_mean
FROM (SELECT *, unnest(['all', 'model']) AS segment_type, unnest(['all', model_id]) AS segment
      FROM api_requests)
GROUP BY ALL
