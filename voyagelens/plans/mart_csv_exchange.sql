-- The raw session mart, which must come back from CSV unchanged.
SELECT session_id, s.user_id, s.trip_id, session_start, session_end, page_clicks, flight_discount_amount, hotel_discount_amount,
       cancellation, birthdate, home_country, home_city, home_airport_lat, home_airport_lon, sign_up_date, destination,
       departure_time, return_time, base_fare_usd, hotel_name, nights, rooms, check_in_time, check_out_time, hotel_per_room_usd
FROM (SELECT DISTINCT * FROM sessions) s LEFT JOIN users USING (user_id) LEFT JOIN flights f ON s.trip_id = f.trip_id
LEFT JOIN hotels h ON s.trip_id = h.trip_id
