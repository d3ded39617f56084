-- Exact interpolated p20 / p80 of the seat-km fare and the discounted room price over kept cohort bookings.
WITH s AS (SELECT DISTINCT * FROM sessions),
c AS (
    SELECT user_id FROM s GROUP BY user_id
    HAVING count(*) FILTER (WHERE session_start >= TIMESTAMP '2023-01-05') > 7
),
cs AS (SELECT * FROM s WHERE user_id IN (SELECT user_id FROM c)),
t AS (
    SELECT trip_id, max(CASE WHEN cancellation = true THEN 1 ELSE 0 END) AS trip_is_canceled
    FROM cs WHERE trip_id IS NOT NULL GROUP BY trip_id
),
p AS (
    SELECT
      CASE WHEN t.trip_is_canceled = 0 AND f.base_fare_usd IS NOT NULL AND f.seats <> 0
           THEN CAST(f.base_fare_usd AS DOUBLE) / 6371.0 * 2 * asin(CASE WHEN sqrt(pow(sin(radians(f.destination_airport_lat - u.home_airport_lat) / 2), 2)
        + cos(radians(u.home_airport_lat)) * cos(radians(f.destination_airport_lat)) * pow(sin(radians(f.destination_airport_lon - u.home_airport_lon) / 2), 2)) > 1 THEN 1.0
        ELSE sqrt(pow(sin(radians(f.destination_airport_lat - u.home_airport_lat) / 2), 2)
        + cos(radians(u.home_airport_lat)) * cos(radians(f.destination_airport_lat)) * pow(sin(radians(f.destination_airport_lon - u.home_airport_lon) / 2), 2)) END) / f.seats
                * (1 - CAST(coalesce(cs.flight_discount_amount, 0) AS DOUBLE)) END AS seat_km,
      CASE WHEN t.trip_is_canceled = 0 AND h.hotel_per_room_usd IS NOT NULL
           THEN CAST(h.hotel_per_room_usd * (1 - coalesce(cs.hotel_discount_amount, 0)) AS DOUBLE) END AS room
    FROM cs JOIN t USING (trip_id) LEFT JOIN flights f USING (trip_id) LEFT JOIN hotels h USING (trip_id)
    LEFT JOIN users u ON u.user_id = cs.user_id
)
SELECT quantile_cont(seat_km, 0.2) AS p20_flight_price_per_seat_per_km_after_discount_after_canceled,
       quantile_cont(seat_km, 0.8) AS p80_flight_price_per_seat_per_km_after_discount_after_canceled,
       quantile_cont(room, 0.2) AS p20_hotel_price_per_room_after_discount_after_canceled,
       quantile_cont(room, 0.8) AS p80_hotel_price_per_room_after_discount_after_canceled
FROM p
