-- Users with more than 7 distinct sessions since 2023-01-05.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT user_id,
       count(*) FILTER (WHERE session_start >= TIMESTAMP '2023-01-05') AS sessions_since_cutoff,
       count(*) AS sessions_all
FROM s GROUP BY user_id
HAVING count(*) FILTER (WHERE session_start >= TIMESTAMP '2023-01-05') > 7
