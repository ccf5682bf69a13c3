WITH calls AS (
    SELECT region, isodow(request_timestamp) AS iso_weekday,
           hour(request_timestamp) AS hour_of_day, latency_ms
    FROM api_requests JOIN api_users USING (user_id)),
cells AS (
    SELECT *, unnest(range(24))::INT AS hour_of_day
    FROM (SELECT region, unnest(range(1, 8))::INT AS iso_weekday FROM calls GROUP BY region))
SELECT cells.*, count(latency_ms) AS n_requests,
       count(latency_ms) / avg(count(latency_ms)) OVER (PARTITION BY region) AS load_index,
       avg(latency_ms)::DOUBLE AS avg_latency_ms
FROM cells LEFT JOIN calls USING (region, iso_weekday, hour_of_day)
GROUP BY 1, 2, 3
