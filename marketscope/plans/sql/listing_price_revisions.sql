-- Price changes between the first and last export of each listing, per zone.
WITH d AS (SELECT DISTINCT ad_id, exported_at, last_price, locality_id FROM flat_ads),
f AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at) = 1),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1),
p AS (
  SELECT loc.zone, f.last_price AS p0, l.last_price AS p1
  FROM f JOIN l USING (ad_id) LEFT JOIN localities loc ON loc.locality_id = l.locality_id
  WHERE l.exported_at > f.exported_at
)
SELECT zone, count(*) AS revised, count(*) FILTER (WHERE p1 < p0) / count(*) AS share_lowered,
       quantile_cont(p1 / p0 - 1, 0.5) AS median_change
FROM p GROUP BY zone
