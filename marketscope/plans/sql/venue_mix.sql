-- Venue count and share per district and category.
SELECT district, category, count(*) AS venues,
       count(*) / sum(count(*)) OVER (PARTITION BY district) AS share_of_district,
       count(*) / sum(count(*)) OVER () AS share_of_city
FROM eateries GROUP BY district, category
