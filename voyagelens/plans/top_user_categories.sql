-- Ten most frequent genders, countries and cities among cohort users.
WITH s AS (SELECT DISTINCT * FROM sessions), c AS (
    SELECT user_id FROM s GROUP BY user_id
    HAVING count(*) FILTER (WHERE session_start >= TIMESTAMP '2023-01-05') > 7
),
cu AS (SELECT u.* FROM users u JOIN c USING (user_id)),
v AS (
    SELECT 'gender' AS column_name, gender AS value FROM cu
    UNION ALL SELECT 'home_country', home_country FROM cu
    UNION ALL SELECT 'home_city', home_city FROM cu
),
n AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank FROM n)
SELECT column_name, value, n, rank FROM r WHERE rank <= 10
