-- Points from kept bookings, the level they give and the booking time at which it was reached.
WITH s AS (SELECT DISTINCT * FROM sessions), m AS (
    SELECT CAST(quantile_disc(h.nights, 0.5) AS INTEGER) AS med
    FROM s JOIN hotels h USING (trip_id) LEFT JOIN flights f USING (trip_id)
    WHERE h.nights > 0 AND s.trip_id IS NOT NULL AND s.hotel_booked = true
      AND f.return_time IS NULL AND s.cancellation = false
), t AS (
    SELECT trip_id, max(CASE WHEN cancellation = true THEN 1 ELSE 0 END) AS trip_is_canceled
    FROM s WHERE trip_id IS NOT NULL GROUP BY trip_id
), e AS (
    SELECT s.*, t.trip_is_canceled, f.destination,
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
), p AS (
    SELECT user_id, session_start, sum((CASE WHEN booked THEN coalesce(base_fare_usd * (1 - coalesce(flight_discount_amount, 0)), 0)
                 + coalesce(hotel_per_room_usd * rooms * nights_clean * (1 - coalesce(hotel_discount_amount, 0)), 0) ELSE 0 END)) AS points FROM e WHERE kept AND booked GROUP BY user_id, session_start
), r AS (SELECT *, sum(points) OVER (PARTITION BY user_id ORDER BY session_start) AS running FROM p),
u AS (SELECT user_id, sum(points) AS points FROM p GROUP BY user_id),
n AS (SELECT *, CASE WHEN points >= 5000 THEN 5000 WHEN points >= 2500 THEN 2500 WHEN points >= 1000 THEN 1000 END AS need FROM u)
SELECT user_id, CAST(points AS DECIMAL(38,4)) AS points, CASE need WHEN 5000 THEN 'gold' WHEN 2500 THEN 'silver' WHEN 1000 THEN 'bronze' END AS status_level,
       (SELECT min(session_start) FROM r WHERE r.user_id = n.user_id AND r.running >= n.need) AS level_since,
       CAST(CASE WHEN points < 1000 THEN 1000 - points WHEN points < 2500 THEN 2500 - points WHEN points < 5000 THEN 5000 - points END AS DECIMAL(38,4)) AS points_to_next
FROM n
