-- Current listings within their zone's 1st to 99th percentile of price per m².
WITH cur AS (
  SELECT f.*, l.zone, f.last_price / f.total_area AS ppm
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  LEFT JOIN localities l USING (locality_id)
), b AS (
  SELECT zone, quantile_cont(ppm, 0.01) AS lo, quantile_cont(ppm, 0.99) AS hi FROM cur GROUP BY zone
)
SELECT ad_id, cur.zone, ppm, lo, hi
FROM cur LEFT JOIN b ON cur.zone IS NOT DISTINCT FROM b.zone
WHERE ppm IS NULL OR ppm BETWEEN lo AND hi
