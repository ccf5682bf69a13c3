SELECT segment_type, segment, count(*) AS n_requests, count(DISTINCT user_id) AS n_users,
       count(DISTINCT date_key) AS n_days, avg(tokens_input) AS avg_tokens_input,
       avg(tokens_output) AS avg_tokens_output
FROM (SELECT *, unnest(['all', 'industry', 'company']) AS segment_type,
             unnest(['all', industry, company_name]) AS segment
      FROM (${star_facts}))
GROUP BY ALL
