SELECT event_id, request_id, model_id, tokens_input, tokens_output, tokens_total, cost_usd
FROM (${priced_events})
