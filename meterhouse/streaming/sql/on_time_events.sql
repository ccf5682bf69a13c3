-- Each event once, if it arrived within a day of its request.
SELECT DISTINCT *
FROM request_events
WHERE received_at BETWEEN request_timestamp AND request_timestamp + INTERVAL 24 HOUR
