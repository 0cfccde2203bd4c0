-- Canonical locality of every locality id after merging spelling variants.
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
)
SELECT locality_id, norm_name, canonical_id, canonical_name, variants FROM mapped
