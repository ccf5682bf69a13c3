-- Catalog lines that have a model and both prices, with the flag as a boolean.
SELECT * REPLACE (
           coalesce(lower(trim(is_active, E' \t\r\n')) IN ('true', '1', 'yes'), false) AS is_active)
FROM model_catalog
WHERE model_id IS NOT NULL AND cost_per_input_token + cost_per_output_token IS NOT NULL
