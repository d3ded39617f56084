-- Kept booking rows offered any discount.
WITH s AS (SELECT DISTINCT * FROM sessions), t AS (
    SELECT trip_id, max(CASE WHEN cancellation = true THEN 1 ELSE 0 END) AS trip_is_canceled
    FROM s WHERE trip_id IS NOT NULL GROUP BY trip_id
)
SELECT s.session_id,
  CASE WHEN s.trip_id IS NOT NULL AND t.trip_is_canceled = 0 AND s.cancellation = false
        AND (s.flight_discount = true OR s.hotel_discount = true) THEN 1 ELSE 0 END
    AS is_booking_with_discount_offered_not_canceled
FROM s LEFT JOIN t USING (trip_id)
