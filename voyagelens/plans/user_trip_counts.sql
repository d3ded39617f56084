-- Per cohort user: distinct trips, cancelling sessions, sessions of never-cancelled trips.
WITH s AS (SELECT DISTINCT * FROM sessions), c AS (
    SELECT user_id FROM s GROUP BY user_id
    HAVING count(*) FILTER (WHERE session_start >= TIMESTAMP '2023-01-05') > 7
), t AS (
    SELECT trip_id, max(CASE WHEN cancellation = true THEN 1 ELSE 0 END) AS trip_is_canceled
    FROM s WHERE trip_id IS NOT NULL GROUP BY trip_id
)
SELECT s.user_id,
  count(DISTINCT s.trip_id) AS trips_booked_all,
  count(*) FILTER (WHERE s.trip_id IS NOT NULL AND s.cancellation = true) AS trips_booked_canceled,
  count(*) FILTER (WHERE s.trip_id IS NOT NULL AND t.trip_is_canceled = 0) AS trips_booked_not_canceled
FROM s LEFT JOIN t USING (trip_id) WHERE s.user_id IN (SELECT user_id FROM c)
GROUP BY s.user_id
