-- Each event once, if it has a known model and both token counts, with its bill.
SELECT DISTINCT e.*, tokens_input::BIGINT + tokens_output AS tokens_total,
       round(tokens_input * cost_per_input_token::DECIMAL(24, 10)
             + tokens_output * cost_per_output_token::DECIMAL(24, 10), 6)::DECIMAL(18, 6)
           AS cost_usd
FROM request_events AS e
JOIN api_models USING (model_id)
WHERE tokens_input IS NOT NULL AND tokens_output IS NOT NULL
