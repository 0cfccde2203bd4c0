-- Venues and competitors within 500 m of each venue; venues listed twice count once.
WITH e AS (SELECT * FROM eateries
           QUALIFY venue_id = min(venue_id) OVER (PARTITION BY trim(regexp_replace(lower(nfc_normalize(name)), '\s+', ' ', 'g')),
                                                               trim(regexp_replace(lower(nfc_normalize(address)), '\s+', ' ', 'g')))),
p AS (SELECT a.venue_id, b.category = a.category AS rival, b.rating,
             2 * 6371000 * asin(sqrt(sin(radians(a.lat - b.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ** 2)) AS metres
      FROM e a JOIN e b ON a.venue_id <> b.venue_id)
SELECT e.venue_id, e.category, e.district, count(p.venue_id) AS neighbours, count(p.venue_id) FILTER (WHERE rival) AS competitors,
       min(metres) FILTER (WHERE rival) AS nearest_m, avg(p.rating) FILTER (WHERE rival) AS competitor_rating
FROM e LEFT JOIN p ON p.venue_id = e.venue_id AND metres <= 500 GROUP BY ALL
