-- Whole days from the end of a booking session to departure; last-minute flag.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT s.session_id,
  CASE WHEN s.cancellation = false AND s.trip_id IS NOT NULL THEN CAST(trunc((epoch_us(f.departure_time) - epoch_us(s.session_end)) / 86400000000.0) AS INTEGER) END
    AS days_between_booking_and_departure,
  CASE WHEN s.cancellation = false AND s.trip_id IS NOT NULL
        AND CAST(trunc((epoch_us(f.departure_time) - epoch_us(s.session_end)) / 86400000000.0) AS INTEGER) <= 14 THEN 1 END AS is_last_minute_booking
FROM s LEFT JOIN flights f USING (trip_id)
