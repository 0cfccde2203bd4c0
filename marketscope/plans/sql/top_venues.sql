-- The 15 best rated venues.
SELECT CAST(row_number() OVER (ORDER BY rating DESC, venue_id) AS INTEGER) AS position, venue_id,
       trim(name) AS name, category, district, rating
FROM eateries WHERE rating IS NOT NULL
ORDER BY rating DESC, venue_id LIMIT 15
