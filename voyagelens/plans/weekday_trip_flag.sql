-- Departure and return on weekdays with no weekend day between.
WITH s AS (SELECT DISTINCT * FROM sessions)
SELECT s.session_id,
  CASE WHEN isodow(f.departure_time) <= 5 AND isodow(f.return_time) <= 5
        AND NOT EXISTS (
            SELECT 1 FROM generate_series(CAST(f.departure_time AS DATE), CAST(f.return_time AS DATE),
                                          INTERVAL 1 DAY) AS g(d)
            WHERE isodow(g.d) >= 6)
       THEN 1 ELSE 0 END AS is_during_week_trip
FROM s LEFT JOIN flights f USING (trip_id)
