SELECT segment_type, segment, http_status, count(*) AS n_requests,
       count(*) / sum(count(*)) OVER (PARTITION BY segment_type, segment) AS share
FROM (SELECT *, unnest(['all', 'endpoint']) AS segment_type,
             unnest(['all', endpoint_path]) AS segment
      FROM api_requests)
GROUP BY 1, 2, 3
