-- Fares per session.
WITH s AS (SELECT DISTINCT * FROM sessions), m AS (
    SELECT CAST(quantile_disc(h.nights, 0.5) AS INTEGER) AS med
    FROM s JOIN hotels h USING (trip_id) LEFT JOIN flights f USING (trip_id)
    WHERE h.nights > 0 AND s.trip_id IS NOT NULL AND s.hotel_booked = true
      AND f.return_time IS NULL AND s.cancellation = false
), t AS (
    SELECT trip_id, max(CASE WHEN cancellation = true THEN 1 ELSE 0 END) AS trip_is_canceled
    FROM s WHERE trip_id IS NOT NULL GROUP BY trip_id
), e AS (
    SELECT s.*, t.trip_is_canceled,
           s.cancellation = false AND s.trip_id IS NOT NULL AS booked,
           coalesce(t.trip_is_canceled = 0, false) AND s.trip_id IS NOT NULL AS kept,
           f.seats, f.return_flight_booked, f.departure_time, f.return_time, f.checked_bags,
           f.destination_airport_lat, f.destination_airport_lon, f.base_fare_usd,
           h.nights, h.rooms, h.hotel_per_room_usd,
           CAST(CASE WHEN h.nights <= 0 AND s.trip_id IS NOT NULL AND s.cancellation = false THEN
                    CASE WHEN f.return_flight_booked = true THEN CAST(trunc((epoch_us(f.return_time) - epoch_us(f.departure_time)) / 86400000000.0) AS INTEGER)
                         ELSE (SELECT med FROM m) END
                ELSE h.nights END AS INTEGER) AS nights_clean
    FROM s LEFT JOIN t USING (trip_id) LEFT JOIN flights f USING (trip_id) LEFT JOIN hotels h USING (trip_id)
)
SELECT session_id,
  CAST(CASE WHEN booked THEN base_fare_usd END AS DECIMAL(38,4)) AS total_flight_price_before_discount_before_canceled,
  CAST(CASE WHEN booked THEN base_fare_usd * (1 - coalesce(flight_discount_amount, 0)) END AS DECIMAL(38,4))
    AS total_flight_price_after_discount_before_canceled,
  CAST(CASE WHEN kept THEN base_fare_usd * (1 - coalesce(flight_discount_amount, 0)) END AS DECIMAL(38,4))
    AS total_flight_price_after_discount_after_canceled
FROM e
