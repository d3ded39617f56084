-- Per trip status over distinct sessions.
WITH s AS (SELECT DISTINCT * FROM sessions),
t AS (
    SELECT trip_id, min(user_id) AS user_id,
           min(session_start) FILTER (WHERE cancellation = false) AS booked_at,
           min(session_start) FILTER (WHERE cancellation = true) AS canceled_at
    FROM s WHERE trip_id IS NOT NULL GROUP BY trip_id
)
SELECT trip_id, user_id, booked_at, canceled_at,
       CASE WHEN canceled_at IS NOT NULL THEN 'canceled' WHEN booked_at IS NOT NULL THEN 'booked'
            ELSE 'unknown' END AS status
FROM t
