-- Haversine km from the home airport to the destination.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT s.session_id,
  6371.0 * 2 * asin(CASE WHEN sqrt(pow(sin(radians(f.destination_airport_lat - u.home_airport_lat) / 2), 2)
        + cos(radians(u.home_airport_lat)) * cos(radians(f.destination_airport_lat)) * pow(sin(radians(f.destination_airport_lon - u.home_airport_lon) / 2), 2)) > 1 THEN 1.0
        ELSE sqrt(pow(sin(radians(f.destination_airport_lat - u.home_airport_lat) / 2), 2)
        + cos(radians(u.home_airport_lat)) * cos(radians(f.destination_airport_lat)) * pow(sin(radians(f.destination_airport_lon - u.home_airport_lon) / 2), 2)) END)
    AS flight_distance_km
FROM s LEFT JOIN flights f USING (trip_id) LEFT JOIN users u ON u.user_id = s.user_id
