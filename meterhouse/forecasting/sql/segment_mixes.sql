-- Each segment's requests on active models, as whole percents by largest remainder.
SELECT segment_type, segment, model_id, n_requests,
       (whole + (rank() OVER (mix ORDER BY rest DESC, model_id) <= 100 - sum(whole) OVER mix)::INT
       )::INT AS pct
FROM (SELECT segment_type, segment, model_id, count(*) AS n_requests,
             sum(count(*)) OVER (PARTITION BY segment_type, segment) AS total,
             100 * n_requests // total AS whole, 100 * n_requests % total AS rest
      FROM (${segment_facts}) SEMI JOIN (${catalog_active}) USING (model_id)
      GROUP BY 1, 2, 3)
WINDOW mix AS (PARTITION BY segment_type, segment)
