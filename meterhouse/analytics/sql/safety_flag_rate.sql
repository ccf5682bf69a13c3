SELECT segment_type, segment, count(*) AS n_requests, count(*) FILTER (safety_flag) AS n_flagged,
       avg(safety_flag::INT) AS flag_rate
FROM (SELECT 'all' AS segment_type, 'all' AS segment, safety_flag FROM api_requests
      UNION ALL
      SELECT unnest(['tier', 'company']), unnest([billing_tier, company_name]), safety_flag
      FROM api_requests JOIN api_users USING (user_id))
GROUP BY ALL
