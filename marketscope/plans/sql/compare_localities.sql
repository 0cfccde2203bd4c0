-- Canonical localities with at least 20 listings against their whole zone.
WITH canon AS (
  SELECT locality_id, locality_name, zone,
         trim(regexp_replace(replace(lower(nfc_normalize(locality_name)), 'ё', 'е'), '\s+', ' ', 'g')) AS norm_name
  FROM localities
), groups AS (
  SELECT norm_name, min(locality_id) AS canonical_id, count(*) AS variants FROM canon GROUP BY norm_name
), mapped AS (
  SELECT c.locality_id, c.norm_name, g.canonical_id, k.locality_name AS canonical_name,
         k.zone AS canonical_zone, g.variants
  FROM canon c JOIN groups g USING (norm_name) JOIN canon k ON k.locality_id = g.canonical_id
), cur AS (
  SELECT f.*, m.canonical_id, m.canonical_name, m.canonical_zone AS zone,
         f.last_price / f.total_area AS ppm
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  JOIN mapped m USING (locality_id)
), loc AS (
  SELECT canonical_id, canonical_name, zone, count(*) AS listings,
         quantile_cont(ppm, 0.5) AS median_ppm, quantile_cont(days_exposition, 0.5) AS median_days,
         count(days_exposition) / count(*) AS share_closed
  FROM cur GROUP BY ALL HAVING count(*) >= 20
), z AS (
  SELECT zone, quantile_cont(ppm, 0.5) AS z_ppm, quantile_cont(days_exposition, 0.5) AS z_days,
         count(days_exposition) / count(*) AS z_closed
  FROM cur GROUP BY zone
)
SELECT canonical_id, canonical_name, loc.zone, listings, median_ppm, median_days, share_closed,
       median_ppm / nullif(z_ppm, 0) AS ppm_ratio, median_days / nullif(z_days, 0) AS days_ratio,
       share_closed / nullif(z_closed, 0) AS closed_ratio
FROM loc LEFT JOIN z ON loc.zone IS NOT DISTINCT FROM z.zone
