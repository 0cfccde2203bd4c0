-- Current, validated row per listing.
WITH cur AS (
  SELECT f.*, l.zone, f.last_price / f.total_area AS ppm,
         f.first_day_exposition + CAST(floor(f.days_exposition) AS INTEGER) AS close_date
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  LEFT JOIN localities l USING (locality_id)
)
SELECT ad_id, exported_at, locality_id, zone, first_day_exposition, days_exposition,
       days_exposition IS NOT NULL AS closed,
       CASE WHEN days_exposition IS NOT NULL THEN close_date END AS close_date,
       last_price, total_area, ppm AS price_per_m2, rooms, floor, floors_total, ceiling_height,
       NOT (coalesce(floor > floors_total, false) OR coalesce(ceiling_height NOT BETWEEN 2 AND 6, false)
            OR coalesce(living_area + kitchen_area > total_area, false)) AS valid
FROM cur
