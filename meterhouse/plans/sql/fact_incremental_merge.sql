WITH built AS (${star_mart_build}), arrived AS (${stream_fact_ingest})
SELECT *, 'kept' AS merge_action FROM built ANTI JOIN arrived USING (request_id)
UNION ALL
SELECT * EXCLUDE (event_id), if(request_id IN (SELECT request_id FROM built), 'updated', 'inserted')
FROM arrived
