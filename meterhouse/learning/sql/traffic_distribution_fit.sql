SELECT model_id, count(log_latency) AS n_latency, avg(log_latency) AS latency_mu,
       stddev_pop(log_latency) AS latency_sigma, count(log_size) AS n_tokens,
       1 / nullif(avg(log_size), 0) AS pareto_alpha
FROM (SELECT model_id, ln(if(latency_ms > 0, latency_ms, NULL)) AS log_latency,
             ln(if(tokens_input >= 50, tokens_input / 50, NULL)) AS log_size
      FROM api_requests)
GROUP BY model_id
