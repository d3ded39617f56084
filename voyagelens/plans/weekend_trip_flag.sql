-- Booking rows departing on a Saturday and returning 1 or 2 whole days later.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT s.session_id,
  CASE WHEN s.cancellation = false AND s.trip_id IS NOT NULL
        AND CAST(trunc((epoch_us(f.return_time) - epoch_us(f.departure_time)) / 86400000000.0) AS INTEGER) IN (1, 2)
        AND isodow(f.departure_time) = 6 THEN 1 ELSE 0 END AS is_weekend_trip
FROM s LEFT JOIN flights f USING (trip_id)
