-- NULL counts of every raw column, repeats included.
SELECT 'users' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(*) - count(user_id) AS nulls FROM users
UNION ALL
SELECT 'users' AS table_name, 'birthdate' AS column_name, count(*) AS rows, count(*) - count(birthdate) AS nulls FROM users
UNION ALL
SELECT 'users' AS table_name, 'gender' AS column_name, count(*) AS rows, count(*) - count(gender) AS nulls FROM users
UNION ALL
SELECT 'users' AS table_name, 'married' AS column_name, count(*) AS rows, count(*) - count(married) AS nulls FROM users
UNION ALL
SELECT 'users' AS table_name, 'has_children' AS column_name, count(*) AS rows, count(*) - count(has_children) AS nulls FROM users
UNION ALL
SELECT 'users' AS table_name, 'home_country' AS column_name, count(*) AS rows, count(*) - count(home_country) AS nulls FROM users
UNION ALL
SELECT 'users' AS table_name, 'home_city' AS column_name, count(*) AS rows, count(*) - count(home_city) AS nulls FROM users
UNION ALL
SELECT 'users' AS table_name, 'home_airport' AS column_name, count(*) AS rows, count(*) - count(home_airport) AS nulls FROM users
UNION ALL
SELECT 'users' AS table_name, 'home_airport_lat' AS column_name, count(*) AS rows, count(*) - count(home_airport_lat) AS nulls FROM users
UNION ALL
SELECT 'users' AS table_name, 'home_airport_lon' AS column_name, count(*) AS rows, count(*) - count(home_airport_lon) AS nulls FROM users
UNION ALL
SELECT 'users' AS table_name, 'sign_up_date' AS column_name, count(*) AS rows, count(*) - count(sign_up_date) AS nulls FROM users
UNION ALL
SELECT 'sessions' AS table_name, 'session_id' AS column_name, count(*) AS rows, count(*) - count(session_id) AS nulls FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(*) - count(user_id) AS nulls FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'trip_id' AS column_name, count(*) AS rows, count(*) - count(trip_id) AS nulls FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'session_start' AS column_name, count(*) AS rows, count(*) - count(session_start) AS nulls FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'session_end' AS column_name, count(*) AS rows, count(*) - count(session_end) AS nulls FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'page_clicks' AS column_name, count(*) AS rows, count(*) - count(page_clicks) AS nulls FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'flight_discount' AS column_name, count(*) AS rows, count(*) - count(flight_discount) AS nulls FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'flight_discount_amount' AS column_name, count(*) AS rows, count(*) - count(flight_discount_amount) AS nulls FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'hotel_discount' AS column_name, count(*) AS rows, count(*) - count(hotel_discount) AS nulls FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'hotel_discount_amount' AS column_name, count(*) AS rows, count(*) - count(hotel_discount_amount) AS nulls FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'flight_booked' AS column_name, count(*) AS rows, count(*) - count(flight_booked) AS nulls FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'hotel_booked' AS column_name, count(*) AS rows, count(*) - count(hotel_booked) AS nulls FROM sessions
UNION ALL
SELECT 'sessions' AS table_name, 'cancellation' AS column_name, count(*) AS rows, count(*) - count(cancellation) AS nulls FROM sessions
UNION ALL
SELECT 'flights' AS table_name, 'trip_id' AS column_name, count(*) AS rows, count(*) - count(trip_id) AS nulls FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'origin_airport' AS column_name, count(*) AS rows, count(*) - count(origin_airport) AS nulls FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'destination' AS column_name, count(*) AS rows, count(*) - count(destination) AS nulls FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'destination_airport' AS column_name, count(*) AS rows, count(*) - count(destination_airport) AS nulls FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'seats' AS column_name, count(*) AS rows, count(*) - count(seats) AS nulls FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'return_flight_booked' AS column_name, count(*) AS rows, count(*) - count(return_flight_booked) AS nulls FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'departure_time' AS column_name, count(*) AS rows, count(*) - count(departure_time) AS nulls FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'return_time' AS column_name, count(*) AS rows, count(*) - count(return_time) AS nulls FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'checked_bags' AS column_name, count(*) AS rows, count(*) - count(checked_bags) AS nulls FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'trip_airline' AS column_name, count(*) AS rows, count(*) - count(trip_airline) AS nulls FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'destination_airport_lat' AS column_name, count(*) AS rows, count(*) - count(destination_airport_lat) AS nulls FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'destination_airport_lon' AS column_name, count(*) AS rows, count(*) - count(destination_airport_lon) AS nulls FROM flights
UNION ALL
SELECT 'flights' AS table_name, 'base_fare_usd' AS column_name, count(*) AS rows, count(*) - count(base_fare_usd) AS nulls FROM flights
UNION ALL
SELECT 'hotels' AS table_name, 'trip_id' AS column_name, count(*) AS rows, count(*) - count(trip_id) AS nulls FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'hotel_name' AS column_name, count(*) AS rows, count(*) - count(hotel_name) AS nulls FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'nights' AS column_name, count(*) AS rows, count(*) - count(nights) AS nulls FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'rooms' AS column_name, count(*) AS rows, count(*) - count(rooms) AS nulls FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'check_in_time' AS column_name, count(*) AS rows, count(*) - count(check_in_time) AS nulls FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'check_out_time' AS column_name, count(*) AS rows, count(*) - count(check_out_time) AS nulls FROM hotels
UNION ALL
SELECT 'hotels' AS table_name, 'hotel_per_room_usd' AS column_name, count(*) AS rows, count(*) - count(hotel_per_room_usd) AS nulls FROM hotels
