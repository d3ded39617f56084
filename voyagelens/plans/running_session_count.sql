-- Running count of each user's sessions since the cutoff; ties share a count.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT session_id, user_id,
       count(*) OVER (PARTITION BY user_id ORDER BY session_start
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS number_of_sessions
FROM s WHERE session_start >= TIMESTAMP '2023-01-05'
