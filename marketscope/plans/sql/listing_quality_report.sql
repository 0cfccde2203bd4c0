-- Current listings breaking each plausibility rule.
WITH cur AS (
  SELECT f.*, l.zone, f.last_price / f.total_area AS ppm,
         f.first_day_exposition + CAST(floor(f.days_exposition) AS INTEGER) AS close_date
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  LEFT JOIN localities l USING (locality_id)
), c AS (
  SELECT count(*) AS n_all,
         count(*) FILTER (WHERE floor > floors_total) AS floor_above_top,
         count(*) FILTER (WHERE ceiling_height NOT BETWEEN 2 AND 6) AS ceiling_out_of_range,
         count(*) FILTER (WHERE living_area + kitchen_area > total_area) AS areas_exceed_total,
         count(*) FILTER (WHERE locality_id IS NULL) AS null_locality
  FROM cur
)
SELECT 'floor_above_top' AS rule, floor_above_top AS listings, floor_above_top / n_all AS share FROM c
UNION ALL SELECT 'ceiling_out_of_range', ceiling_out_of_range, ceiling_out_of_range / n_all FROM c
UNION ALL SELECT 'areas_exceed_total', areas_exceed_total, areas_exceed_total / n_all FROM c
UNION ALL SELECT 'null_locality', null_locality, null_locality / n_all FROM c
