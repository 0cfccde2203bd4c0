-- Price per m² and speed of sale by floor position per zone.
WITH cur AS (
  SELECT f.*, l.zone, f.last_price / f.total_area AS ppm,
         f.first_day_exposition + CAST(floor(f.days_exposition) AS INTEGER) AS close_date
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  LEFT JOIN localities l USING (locality_id)
)
SELECT zone, CASE WHEN floor = 1 THEN 'first' WHEN floor = floors_total THEN 'last' ELSE 'other' END AS floor_type,
       count(*) AS listings, quantile_cont(ppm, 0.5) AS median_ppm,
       count(days_exposition) / count(*) AS share_closed,
       quantile_cont(days_exposition, 0.5) AS median_days
FROM cur WHERE floors_total IS NOT NULL AND floor <= floors_total
GROUP BY ALL
