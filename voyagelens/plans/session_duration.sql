-- Session length in seconds.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT session_id, (epoch_us(session_end) - epoch_us(session_start)) / 1000000.0 AS session_duration_sec FROM s
