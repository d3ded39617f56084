-- One row per trip named by a session.
WITH s AS (SELECT DISTINCT * FROM sessions),
tr AS (
    SELECT trip_id, min(user_id) AS user_id,
           min(session_start) FILTER (WHERE cancellation = false) AS booked_at,
           min(session_start) FILTER (WHERE cancellation = true) AS canceled_at
    FROM s WHERE trip_id IS NOT NULL GROUP BY trip_id
)
SELECT trip_id, user_id, booked_at, canceled_at, canceled_at IS NOT NULL AS is_canceled,
       EXISTS (SELECT 1 FROM flights f WHERE f.trip_id = tr.trip_id) AS has_flight,
       EXISTS (SELECT 1 FROM hotels h WHERE h.trip_id = tr.trip_id) AS has_hotel
FROM tr
