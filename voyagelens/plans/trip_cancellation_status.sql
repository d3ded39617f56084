-- Per trip: cancelled by any session, booking and cancelling session counts.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT trip_id,
       max(CASE WHEN cancellation = true THEN 1 ELSE 0 END) AS trip_is_canceled,
       count(*) FILTER (WHERE cancellation = false) AS booking_sessions,
       count(*) FILTER (WHERE cancellation = true) AS cancel_sessions
FROM s WHERE trip_id IS NOT NULL GROUP BY trip_id
