WITH measures AS (
    SELECT median(latency_ms::DOUBLE) AS latency_median,
           quantile_cont(latency_ms::DOUBLE, 0.95) / nullif(latency_median, 0) AS latency_tail,
           min(latency_ms) AS latency_min, max(latency_ms) AS latency_max,
           quantile_cont(tokens_input, 0.99) / nullif(median(tokens_input), 0) AS input_tail,
           count(*) FILTER (tokens_total <> tokens_input::BIGINT + tokens_output) AS token_identity,
           avg((http_status = 200)::INT) AS status_200, avg((http_status = 429)::INT) AS status_429,
           avg((http_status = 500)::INT) AS status_500, avg((http_status = 401)::INT) AS status_401,
           avg(safety_flag::INT) AS flag_rate,
           (SELECT avg((billing_tier = 'Free')::INT) FROM api_users) AS free_share,
           (SELECT sum(traffic_weight) FROM model_catalog) AS weight_sum,
           (SELECT count(*) FROM model_catalog
            WHERE (cost_per_output_token > cost_per_input_token
                   AND cost_per_input_token > 0) IS NOT TRUE) AS price_order
    FROM api_requests)
SELECT check_name, observed,
       coalesce(CASE check_name
           WHEN 'latency_median' THEN observed BETWEEN 500 AND 800
           WHEN 'latency_tail' THEN observed > 2
           WHEN 'latency_min' THEN observed >= 50
           WHEN 'latency_max' THEN observed <= 30000
           WHEN 'input_tail' THEN observed > 8
           WHEN 'status_200' THEN observed BETWEEN 0.925 AND 0.955
           WHEN 'status_429' THEN observed BETWEEN 0.02 AND 0.04
           WHEN 'status_500' THEN observed BETWEEN 0.01 AND 0.03
           WHEN 'status_401' THEN observed BETWEEN 0 AND 0.02
           WHEN 'flag_rate' THEN observed BETWEEN 0.004 AND 0.012
           WHEN 'free_share' THEN observed > 0.35
           WHEN 'weight_sum' THEN observed = 1
           ELSE observed = 0
       END, false) AS passed
FROM (SELECT COLUMNS(*)::DOUBLE FROM measures)
UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(*)))
