-- Segment measures per (zone, rooms) over the current snapshot of each listing.
WITH cur AS (
  SELECT f.*, l.zone, f.last_price / f.total_area AS ppm,
         f.first_day_exposition + CAST(floor(f.days_exposition) AS INTEGER) AS close_date
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  LEFT JOIN localities l USING (locality_id)
)
SELECT zone, rooms, count(*) AS listings,
       quantile_cont(ppm, 0.5) AS median_ppm,
       quantile_cont(days_exposition, 0.5) AS median_days,
       count(days_exposition) / count(*) AS share_closed
FROM cur GROUP BY zone, rooms
