-- Load report: rows read, written after dropping repeats, and rejected for a missing key.
SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows_read,
       count(*) FILTER (WHERE user_id IS NOT NULL) AS rows_written,
       count(*) FILTER (WHERE user_id IS NULL) AS rows_rejected
FROM (SELECT DISTINCT * FROM users)
UNION ALL
SELECT 'sessions' AS table_name, (SELECT count(*) FROM sessions) AS rows_read,
       count(*) FILTER (WHERE session_id IS NOT NULL) AS rows_written,
       count(*) FILTER (WHERE session_id IS NULL) AS rows_rejected
FROM (SELECT DISTINCT * FROM sessions)
UNION ALL
SELECT 'flights' AS table_name, (SELECT count(*) FROM flights) AS rows_read,
       count(*) FILTER (WHERE trip_id IS NOT NULL) AS rows_written,
       count(*) FILTER (WHERE trip_id IS NULL) AS rows_rejected
FROM (SELECT DISTINCT * FROM flights)
UNION ALL
SELECT 'hotels' AS table_name, (SELECT count(*) FROM hotels) AS rows_read,
       count(*) FILTER (WHERE trip_id IS NOT NULL) AS rows_written,
       count(*) FILTER (WHERE trip_id IS NULL) AS rows_rejected
FROM (SELECT DISTINCT * FROM hotels)
