-- Known data anomalies.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT 'nights_not_positive' AS check_name, count(*) FILTER (WHERE nights <= 0) AS flagged, count(*) AS total FROM hotels
UNION ALL
SELECT 'stay_under_24h', count(*) FILTER (WHERE epoch_us(check_out_time) - epoch_us(check_in_time) < 86400000000), count(*) FROM hotels
UNION ALL
SELECT 'checkout_at_11', count(*) FILTER (WHERE CAST(check_out_time AS TIME) = TIME '11:00:00'), count(*) FROM hotels
UNION ALL
SELECT 'zero_seat_flights', count(*) FILTER (WHERE seats = 0), count(*) FROM flights
UNION ALL
SELECT 'cancel_flags_both', count(*) FILTER (WHERE flight_booked = true AND hotel_booked = true), count(*)
FROM s WHERE cancellation = true
