-- Session flags recoded to 1 / 0 / NULL.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT session_id,
       CAST(flight_discount AS INTEGER) AS flight_discount_clean,
       CAST(hotel_discount AS INTEGER) AS hotel_discount_clean,
       CAST(flight_booked AS INTEGER) AS flight_booked_clean,
       CAST(hotel_booked AS INTEGER) AS hotel_booked_clean,
       CAST(cancellation AS INTEGER) AS cancellation_clean
FROM s
