-- Unknown ceiling heights filled with the median of plausible heights per zone and building height.
WITH cur AS (
  SELECT f.*, l.zone, f.last_price / f.total_area AS ppm
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  LEFT JOIN localities l USING (locality_id)
), med AS (
  SELECT zone, floors_total, quantile_cont(ceiling_height, 0.5) AS m
  FROM cur WHERE ceiling_height BETWEEN 2 AND 6 GROUP BY ALL
)
SELECT ad_id, cur.zone, cur.floors_total, ceiling_height, coalesce(ceiling_height, m) AS ceiling_filled,
       ceiling_height IS NULL AND m IS NOT NULL AS filled
FROM cur LEFT JOIN med ON cur.zone IS NOT DISTINCT FROM med.zone
                      AND cur.floors_total IS NOT DISTINCT FROM med.floors_total
