-- Per cohort user: session counts, clicks, discount offers and time spent.
WITH s AS (SELECT DISTINCT * FROM sessions), c AS (
    SELECT user_id FROM s GROUP BY user_id
    HAVING count(*) FILTER (WHERE session_start >= TIMESTAMP '2023-01-05') > 7
),
x AS (
    SELECT s.*, f.departure_time,
           CASE WHEN s.cancellation = false AND s.trip_id IS NOT NULL THEN 'booking'
                WHEN s.cancellation = true AND s.trip_id IS NOT NULL THEN 'canceling'
                WHEN s.cancellation = false AND s.trip_id IS NULL THEN 'browsing'
                ELSE 'none' END AS cat
    FROM s LEFT JOIN flights f USING (trip_id) WHERE s.user_id IN (SELECT user_id FROM c)
)
SELECT user_id,
  count(*) AS sessions_cnt,
  count(*) FILTER (WHERE cat = 'browsing') AS sessions_browsing_cnt,
  count(*) FILTER (WHERE cat = 'canceling') AS sessions_canceling_cnt,
  count(*) FILTER (WHERE cat = 'booking') AS sessions_booking_cnt,
  CAST(sum(page_clicks) AS BIGINT) AS page_clicks_total,
  CAST(coalesce(sum(page_clicks) FILTER (WHERE cat = 'browsing'), 0) AS BIGINT) AS page_clicks_clicks_browsing,
  CAST(coalesce(sum(page_clicks) FILTER (WHERE cat = 'canceling'), 0) AS BIGINT) AS page_clicks_canceling,
  CAST(coalesce(sum(page_clicks) FILTER (WHERE cat = 'booking'), 0) AS BIGINT) AS page_clicks_booking,
  count(*) FILTER (WHERE flight_discount = true OR hotel_discount = true) AS sessions_with_discount_offer_cnt,
  sum((epoch_us(session_end) - epoch_us(session_start)) / 1000000.0) AS session_duration_sec,
  CAST(sum(CASE WHEN cat = 'booking' THEN CAST(trunc((epoch_us(departure_time) - epoch_us(session_end)) / 86400000000.0) AS INTEGER) END) AS BIGINT)
    AS sum_days_between_booking_and_departure
FROM x GROUP BY user_id
