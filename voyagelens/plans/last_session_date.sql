-- Latest session end over all sessions of cohort users.
WITH s AS (SELECT DISTINCT * FROM sessions), c AS (
    SELECT user_id FROM s GROUP BY user_id
    HAVING count(*) FILTER (WHERE session_start >= TIMESTAMP '2023-01-05') > 7
)
SELECT max(session_end) AS last_session_date FROM s WHERE user_id IN (SELECT user_id FROM c)
