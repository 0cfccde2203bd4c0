-- Segment measures for every grouping of zone, rooms and publication year.
WITH cur AS (
  SELECT f.*, l.zone, f.last_price / f.total_area AS ppm,
         f.first_day_exposition + CAST(floor(f.days_exposition) AS INTEGER) AS close_date
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  LEFT JOIN localities l USING (locality_id)
)
SELECT CAST(grouping(zone, rooms, pub_year) AS INTEGER) AS level, zone, rooms, pub_year,
       count(*) AS listings, quantile_cont(ppm, 0.5) AS median_ppm,
       count(days_exposition) / count(*) AS share_closed
FROM (SELECT *, CAST(year(first_day_exposition) AS INTEGER) AS pub_year FROM cur)
GROUP BY CUBE (zone, rooms, pub_year)
