-- Monthly median price per m² per segment and its change on a year before.
WITH cur AS (
  SELECT f.*, l.zone, f.last_price / f.total_area AS ppm
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  LEFT JOIN localities l USING (locality_id)
), m AS (
  SELECT zone, rooms, CAST(date_trunc('month', first_day_exposition) AS DATE) AS pub_month,
         count(*) AS listings, quantile_cont(ppm, 0.5) AS median_ppm
  FROM cur GROUP BY ALL
)
SELECT a.zone, a.rooms, a.pub_month, a.listings, a.median_ppm,
       a.median_ppm / nullif(b.median_ppm, 0) - 1 AS yoy_change
FROM m a LEFT JOIN m b ON a.zone IS NOT DISTINCT FROM b.zone AND a.rooms IS NOT DISTINCT FROM b.rooms
                       AND b.pub_month = a.pub_month - INTERVAL 12 MONTH
