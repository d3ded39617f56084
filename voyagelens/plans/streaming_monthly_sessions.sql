-- Per month of session start over distinct sessions.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT CAST(date_trunc('month', session_start) AS DATE) AS month,
       count(*) AS sessions,
       count(*) FILTER (WHERE trip_id IS NOT NULL AND cancellation = false) AS booking_sessions,
       count(*) FILTER (WHERE trip_id IS NOT NULL AND cancellation = true) AS cancel_sessions,
       count(DISTINCT user_id) AS active_users
FROM s GROUP BY 1 ORDER BY 1
