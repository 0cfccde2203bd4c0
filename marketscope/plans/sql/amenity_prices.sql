-- Median price per m² per zone, listing feature and feature level over the
-- current snapshot of each listing, with its ratio to the zone's median.
WITH cur AS (
  SELECT f.*, l.zone, f.last_price / f.total_area AS ppm
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  LEFT JOIN localities l USING (locality_id)
),
long AS (
  SELECT zone, ppm, 'balcony' AS feature,
         CASE WHEN balcony IS NULL THEN 'unknown' WHEN balcony = 0 THEN 'none'
              WHEN balcony = 1 THEN 'one' ELSE 'two or more' END AS level FROM cur
  UNION ALL
  SELECT zone, ppm, 'parks_within_3km',
         CASE WHEN parks_around3000 IS NULL THEN 'unknown' WHEN parks_around3000 = 0 THEN 'none'
              ELSE 'one or more' END FROM cur
  UNION ALL
  SELECT zone, ppm, 'airport_distance',
         CASE WHEN airports_nearest IS NULL THEN 'unknown'
              WHEN airports_nearest < 10000 THEN 'under 10 km'
              WHEN airports_nearest < 20000 THEN '10-20 km'
              WHEN airports_nearest < 30000 THEN '20-30 km' ELSE '30+ km' END FROM cur
  UNION ALL
  SELECT zone, ppm, 'apartment_status',
         CASE WHEN is_apartment IS NULL THEN 'unknown' WHEN is_apartment THEN 'apartment'
              ELSE 'flat' END FROM cur
  UNION ALL
  SELECT zone, ppm, 'layout',
         CASE WHEN studio THEN 'studio' WHEN open_plan THEN 'open plan' ELSE 'standard' END FROM cur
),
zones AS (SELECT zone, quantile_cont(ppm, 0.5) AS zone_ppm FROM cur GROUP BY zone)
SELECT l.zone, l.feature, l.level, count(*) AS listings,
       quantile_cont(l.ppm, 0.5) AS median_ppm,
       quantile_cont(l.ppm, 0.5) / any_value(z.zone_ppm) AS ratio_to_zone
FROM long l LEFT JOIN zones z ON l.zone IS NOT DISTINCT FROM z.zone
GROUP BY l.zone, l.feature, l.level
