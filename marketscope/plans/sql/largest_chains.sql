-- The 15 largest chains by number of venues.
WITH c AS (SELECT trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS name, category, district, rating FROM eateries WHERE chain = 1),
m AS (SELECT name, category, count(*) AS n FROM c GROUP BY ALL),
mc AS (SELECT name, category AS main_category FROM m
       QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, category) = 1),
g AS (SELECT name, count(*) AS venues, count(DISTINCT district) AS districts, avg(rating) AS mean_rating
      FROM c GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY venues DESC, name) AS INTEGER) AS position, g.name, venues,
       districts, mean_rating, main_category
FROM g JOIN mc USING (name)
ORDER BY venues DESC, g.name LIMIT 15
