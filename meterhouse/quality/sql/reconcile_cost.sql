SELECT request_id, cost_usd,
       (tokens_input * cost_per_input_token::DECIMAL(24, 10)
        + tokens_output * cost_per_output_token::DECIMAL(24, 10))::DECIMAL(24, 10)
           AS expected_cost_usd
FROM (${star_facts})
WHERE abs(cost_usd - expected_cost_usd) > 0.000001
