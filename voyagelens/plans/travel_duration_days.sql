-- Whole days from departure to return.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT s.session_id, CAST(trunc((epoch_us(f.return_time) - epoch_us(f.departure_time)) / 86400000000.0) AS INTEGER) AS travel_duration_days
FROM s LEFT JOIN flights f USING (trip_id)
