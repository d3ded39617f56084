-- Per user activity over distinct sessions.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT user_id,
       count(*) AS sessions_cnt,
       count(DISTINCT trip_id) AS trips_cnt,
       count(*) FILTER (WHERE cancellation = true) AS cancel_sessions,
       CAST(sum(page_clicks) AS BIGINT) AS page_clicks_total,
       min(session_start) AS first_session_start,
       max(session_start) AS last_session_start
FROM s GROUP BY user_id
