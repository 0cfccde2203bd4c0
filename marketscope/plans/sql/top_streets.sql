-- The 10 streets with the most venues; the street is the second comma-separated
-- part of the address, compared without case, spacing or the ё/е difference.
WITH v AS (
  SELECT *, nullif(trim(regexp_replace(replace(lower(nfc_normalize(split_part(address, ',', 2))), 'ё', 'е'),
                                       '\s+', ' ', 'g')), '') AS street
  FROM eateries),
s AS (SELECT * FROM v WHERE street IS NOT NULL),
m AS (SELECT street, category, count(*) AS n FROM s GROUP BY ALL),
mc AS (SELECT street, category AS main_category FROM m
       QUALIFY row_number() OVER (PARTITION BY street ORDER BY n DESC, category) = 1),
g AS (SELECT street, count(*) AS venues, count(DISTINCT district) AS districts,
             count(*) FILTER (WHERE chain = 1) / count(*) AS chain_share, avg(rating) AS mean_rating
      FROM s GROUP BY street)
SELECT CAST(row_number() OVER (ORDER BY venues DESC, street) AS INTEGER) AS position, g.street,
       venues, districts, chain_share, mean_rating, main_category
FROM g JOIN mc USING (street)
ORDER BY venues DESC, g.street LIMIT 10
