-- Lower median of positive nights on booking sessions without a return flight.
WITH s AS (SELECT DISTINCT * FROM sessions), m AS (
    SELECT CAST(quantile_disc(h.nights, 0.5) AS INTEGER) AS med
    FROM s JOIN hotels h USING (trip_id) LEFT JOIN flights f USING (trip_id)
    WHERE h.nights > 0 AND s.trip_id IS NOT NULL AND s.hotel_booked = true
      AND f.return_time IS NULL AND s.cancellation = false
)
SELECT med AS median_nights_no_return_flight FROM m
