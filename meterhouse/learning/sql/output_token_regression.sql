SELECT model_id, count(*) AS n_requests, regr_slope(tokens_output, tokens_input) AS slope,
       regr_intercept(tokens_output, tokens_input) AS intercept,
       if(min(tokens_output) < max(tokens_output), regr_r2(tokens_output, tokens_input), NULL)
           AS r_squared
FROM api_requests
WHERE http_status = 200 AND tokens_input > 0 AND tokens_output > 0
GROUP BY model_id
HAVING count(DISTINCT tokens_input) > 1
