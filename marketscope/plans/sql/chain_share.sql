-- Chain share and mean ratings of chain and independent venues.
SELECT district, category, count(*) AS venues, count(*) FILTER (WHERE chain = 1) / count(*) AS chain_share,
       avg(rating) FILTER (WHERE chain = 1) AS chain_rating, avg(rating) FILTER (WHERE chain <> 1) AS own_rating
FROM eateries GROUP BY district, category
