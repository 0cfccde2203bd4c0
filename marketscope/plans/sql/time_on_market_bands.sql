-- Split of listings by time to close per zone.
WITH cur AS (
  SELECT f.*, l.zone, f.last_price / f.total_area AS ppm,
         f.first_day_exposition + CAST(floor(f.days_exposition) AS INTEGER) AS close_date
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  LEFT JOIN localities l USING (locality_id)
), b AS (
  SELECT *, CASE WHEN days_exposition IS NULL THEN 'open'
                 WHEN days_exposition <= 30 THEN '1-30'
                 WHEN days_exposition <= 90 THEN '31-90'
                 WHEN days_exposition <= 180 THEN '91-180'
                 ELSE '181+' END AS band
  FROM cur
)
SELECT zone, band, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY zone) AS share,
       quantile_cont(total_area, 0.5) AS median_area,
       quantile_cont(ppm, 0.5) AS median_ppm
FROM b GROUP BY zone, band
