-- Per district: streets with a venue there and streets with a single venue in
-- the whole city that lie there.
WITH v AS (
  SELECT district, nullif(trim(regexp_replace(replace(lower(nfc_normalize(split_part(address, ',', 2))), 'ё', 'е'),
                                              '\s+', ' ', 'g')), '') AS street
  FROM eateries),
s AS (SELECT * FROM v WHERE street IS NOT NULL),
singles AS (SELECT min(district) AS district, street FROM s GROUP BY street HAVING count(*) = 1),
d AS (SELECT district, count(DISTINCT street) AS streets FROM s GROUP BY district)
SELECT d.district, d.streets, count(singles.street) AS single_venue_streets,
       count(singles.street) / d.streets AS single_share
FROM d LEFT JOIN singles USING (district)
GROUP BY d.district, d.streets
