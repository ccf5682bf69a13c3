-- Star facts under each segment that they belong to.
SELECT *, unnest(['all', 'company', 'user']) AS segment_type,
       unnest(['all', company_name, user_id]) AS segment
FROM (${star_facts})
