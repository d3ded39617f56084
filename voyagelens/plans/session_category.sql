-- booking / canceling / browsing / no category.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT session_id,
       CASE WHEN cancellation = false AND trip_id IS NOT NULL THEN 'booking'
            WHEN cancellation = true AND trip_id IS NOT NULL THEN 'canceling'
            WHEN cancellation = false AND trip_id IS NULL THEN 'browsing'
            ELSE 'no category' END AS session_category
FROM s
