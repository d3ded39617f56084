-- Age bands on 2025-07-09; a NULL birthdate gives three zeros.
WITH a AS (SELECT user_id, CAST(2025 - year(birthdate) - CASE WHEN 7 < month(birthdate) OR (7 = month(birthdate) AND 9 < day(birthdate))
                                     THEN 1 ELSE 0 END AS INTEGER) AS age FROM users)
SELECT user_id,
       CASE WHEN age < 20 THEN 1 ELSE 0 END AS is_age_below20,
       CASE WHEN age BETWEEN 20 AND 60 THEN 1 ELSE 0 END AS is_age_between_20_and_60,
       CASE WHEN age > 60 THEN 1 ELSE 0 END AS is_age_above60
FROM a
