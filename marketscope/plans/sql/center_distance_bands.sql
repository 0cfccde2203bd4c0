-- Metropolis price per m² by whole kilometre from the centre.
WITH cur AS (
  SELECT f.*, l.zone, f.last_price / f.total_area AS ppm,
         f.first_day_exposition + CAST(floor(f.days_exposition) AS INTEGER) AS close_date
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  LEFT JOIN localities l USING (locality_id)
)
SELECT CAST(floor(city_centers_nearest / 1000) AS INTEGER) AS km, count(*) AS listings,
       quantile_cont(ppm, 0.5) AS median_ppm, avg(ppm) AS mean_ppm,
       quantile_cont(total_area, 0.5) AS median_area
FROM cur WHERE zone = 'metropolis' AND city_centers_nearest IS NOT NULL
GROUP BY ALL
