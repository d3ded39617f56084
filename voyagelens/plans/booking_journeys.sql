-- Visits, clicks and days until each booking; the last journey of a user may have none.
WITH s AS (SELECT DISTINCT session_id, user_id, trip_id, session_start, cancellation, page_clicks FROM sessions),
b AS (SELECT *, trip_id IS NOT NULL AND coalesce(cancellation = false, false) AS booked FROM s),
j AS (SELECT *, 1 + coalesce(sum(booked::INT) OVER (PARTITION BY user_id ORDER BY session_start, session_id
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey FROM b)
SELECT user_id, CAST(journey AS INTEGER) AS journey, min(session_start) AS started_at,
       max(CASE WHEN booked THEN session_start END) AS booked_at, max(CASE WHEN booked THEN trip_id END) AS trip_id,
       count(*) AS visits, CAST(sum(page_clicks) AS BIGINT) AS page_clicks,
       CAST(floor((epoch_us(max(CASE WHEN booked THEN session_start END)) - epoch_us(min(session_start))) / 86400000000.0) AS INTEGER) AS days_to_book
FROM j GROUP BY user_id, journey
