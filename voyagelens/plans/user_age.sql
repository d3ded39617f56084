-- Completed years on 2025-07-09.
SELECT user_id, CAST(2025 - year(birthdate) - CASE WHEN 7 < month(birthdate) OR (7 = month(birthdate) AND 9 < day(birthdate))
                                     THEN 1 ELSE 0 END AS INTEGER) AS age FROM users
