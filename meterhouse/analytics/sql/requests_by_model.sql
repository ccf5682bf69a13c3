SELECT segment_type, segment, model_id, count(*) AS n_requests
FROM (SELECT *, unnest(['all', 'company']) AS segment_type, unnest(['all', company_name]) AS segment
      FROM (${star_facts}))
GROUP BY ALL
