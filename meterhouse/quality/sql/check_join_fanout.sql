WITH joined AS (
    SELECT 'user' AS join_name, request_id, cost_usd
    FROM api_requests JOIN api_users USING (user_id)
    UNION ALL
    SELECT 'model', request_id, cost_usd FROM api_requests JOIN api_models USING (model_id)
    UNION ALL
    SELECT 'catalog', request_id, cost_usd FROM api_requests JOIN model_catalog USING (model_id)
    UNION ALL
    SELECT 'company_industry', request_id, cost_usd
    FROM api_requests JOIN api_users USING (user_id)
    JOIN (SELECT DISTINCT company_name, industry FROM api_users) USING (company_name))
SELECT join_name, (SELECT count(*) FROM api_requests) AS rows_in, count(request_id) AS rows_out,
       (SELECT count(*) FROM api_requests) - count(DISTINCT request_id) AS rows_dropped,
       count(request_id) - count(DISTINCT request_id) AS rows_added,
       (SELECT coalesce(sum(cost_usd), 0) FROM api_requests)::DECIMAL(28, 6) AS cost_in_usd,
       coalesce(sum(cost_usd), 0)::DECIMAL(28, 6) AS cost_out_usd
FROM (SELECT unnest(['user', 'model', 'catalog', 'company_industry']) AS join_name)
LEFT JOIN joined USING (join_name)
GROUP BY join_name
