-- Booking sessions whose product row is missing, and product rows nobody names.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT 'missing_flight' AS kind, session_id AS ref, trip_id FROM s
WHERE trip_id IS NOT NULL AND cancellation = false AND flight_booked = true
  AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.trip_id = s.trip_id)
UNION ALL
SELECT 'missing_hotel', session_id, trip_id FROM s
WHERE trip_id IS NOT NULL AND cancellation = false AND hotel_booked = true
  AND NOT EXISTS (SELECT 1 FROM hotels h WHERE h.trip_id = s.trip_id)
UNION ALL
SELECT 'unreferenced_flight', trip_id, trip_id FROM flights f
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.trip_id = f.trip_id)
UNION ALL
SELECT 'unreferenced_hotel', trip_id, trip_id FROM hotels h
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.trip_id = h.trip_id)
