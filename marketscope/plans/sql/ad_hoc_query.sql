-- Listings and median price per m² by rooms in the metropolis since 2017.
WITH cur AS (
  SELECT f.*, l.zone, f.last_price / f.total_area AS ppm
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  LEFT JOIN localities l USING (locality_id)
)
SELECT rooms, count(*) AS listings, quantile_cont(ppm, 0.5) AS median_ppm,
       avg(CAST(days_exposition IS NOT NULL AS INTEGER)) AS share_closed
FROM cur WHERE zone = 'metropolis' AND first_day_exposition >= DATE '2017-01-01'
GROUP BY rooms
