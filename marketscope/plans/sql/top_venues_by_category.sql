-- The 15 best rated venues of each category.
SELECT category, position, venue_id, district, rating FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY rating DESC, venue_id) AS INTEGER) AS position
  FROM eateries WHERE rating IS NOT NULL)
WHERE position <= 15
