-- Married and has-children frequencies among cohort users.
WITH s AS (SELECT DISTINCT * FROM sessions), c AS (
    SELECT user_id FROM s GROUP BY user_id
    HAVING count(*) FILTER (WHERE session_start >= TIMESTAMP '2023-01-05') > 7
),
cu AS (SELECT u.* FROM users u JOIN c USING (user_id))
SELECT 'married' AS column_name, CAST(married AS INTEGER) AS value, count(*) AS n FROM cu
WHERE married IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'has_children', CAST(has_children AS INTEGER), count(*) FROM cu
WHERE has_children IS NOT NULL GROUP BY 1, 2
