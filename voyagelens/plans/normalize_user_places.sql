-- Home city and country trimmed and lower-cased; empty becomes NULL.
SELECT user_id,
       nullif(lower(regexp_replace(home_city, '^\s+|\s+$', '', 'g')), '') AS home_city,
       nullif(lower(regexp_replace(home_country, '^\s+|\s+$', '', 'g')), '') AS home_country,
       home_airport
FROM users
