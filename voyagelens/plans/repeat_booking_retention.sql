-- By month of first kept booking: customers, and how many book again in each later month.
WITH s AS (SELECT DISTINCT session_id, user_id, trip_id, session_start, cancellation FROM sessions),
bad AS (SELECT DISTINCT trip_id FROM s WHERE cancellation AND trip_id IS NOT NULL),
kept AS (SELECT DISTINCT user_id, CAST(date_trunc('month', session_start) AS DATE) AS m FROM s
         WHERE trip_id IS NOT NULL AND cancellation = false AND trip_id NOT IN (SELECT trip_id FROM bad)),
c AS (SELECT user_id, min(m) AS cohort_month FROM kept GROUP BY user_id),
g AS (SELECT cohort_month, count(*) AS customers FROM c GROUP BY cohort_month),
months AS (SELECT cohort_month, customers, unnest(range(0, date_diff('month', cohort_month, (SELECT max(session_start) FROM s)) + 1)) AS months_since FROM g),
r AS (SELECT cohort_month, date_diff('month', cohort_month, m) AS months_since, count(*) AS n FROM kept JOIN c USING (user_id) GROUP BY ALL)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, customers, coalesce(n, 0) AS returning_customers,
       coalesce(n, 0) / customers AS retention_rate
FROM months LEFT JOIN r USING (cohort_month, months_since)
