-- Segment measures per zone and weekday of publication (1 = Monday) over the
-- current snapshot of each listing, with the median price's ratio to the zone's.
WITH cur AS (
  SELECT f.*, l.zone, f.last_price / f.total_area AS ppm, isodow(f.first_day_exposition) AS weekday
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  LEFT JOIN localities l USING (locality_id)
),
zones AS (SELECT zone, quantile_cont(ppm, 0.5) AS zone_ppm FROM cur GROUP BY zone)
SELECT c.zone, CAST(c.weekday AS INTEGER) AS weekday, count(*) AS listings,
       quantile_cont(c.ppm, 0.5) AS median_ppm,
       quantile_cont(c.ppm, 0.5) / any_value(z.zone_ppm) AS ratio_to_zone,
       count(c.days_exposition) / count(*) AS share_closed,
       quantile_cont(c.days_exposition, 0.5) AS median_days
FROM cur c LEFT JOIN zones z ON c.zone IS NOT DISTINCT FROM z.zone
GROUP BY c.zone, c.weekday
