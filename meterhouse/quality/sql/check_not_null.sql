SELECT event_id, column_name, count(*) AS n_rows
FROM (UNPIVOT (SELECT event_id, COLUMNS(* EXCLUDE (event_id, received_at)) IS NULL
               FROM request_events)
      ON COLUMNS(* EXCLUDE (event_id)) INTO NAME column_name VALUE is_missing)
WHERE is_missing
GROUP BY ALL
