-- Per calendar month: new sign-ups, sessions, booking and cancelling sessions, and the
-- conversion (booking / all sessions) and cancellation (cancelling / booking sessions) rates.
WITH s AS (SELECT DISTINCT session_id, session_start, trip_id, cancellation FROM sessions),
act AS (
    SELECT CAST(date_trunc('month', session_start) AS DATE) AS month,
           count(*) AS sessions,
           count(*) FILTER (WHERE trip_id IS NOT NULL AND cancellation = false) AS booking_sessions,
           count(*) FILTER (WHERE trip_id IS NOT NULL AND cancellation = true) AS cancel_sessions
    FROM s GROUP BY 1
),
su AS (
    SELECT CAST(date_trunc('month', sign_up_date) AS DATE) AS month, count(DISTINCT user_id) AS new_customers
    FROM users WHERE sign_up_date IS NOT NULL GROUP BY 1
)
SELECT coalesce(act.month, su.month) AS month,
       coalesce(su.new_customers, 0) AS new_customers,
       coalesce(act.sessions, 0) AS sessions,
       coalesce(act.booking_sessions, 0) AS booking_sessions,
       coalesce(act.cancel_sessions, 0) AS cancel_sessions,
       CASE WHEN act.sessions > 0 THEN act.booking_sessions / act.sessions END AS conversion_rate,
       CASE WHEN act.booking_sessions > 0 THEN act.cancel_sessions / act.booking_sessions END AS cancellation_rate
FROM act FULL OUTER JOIN su ON act.month = su.month
ORDER BY month
