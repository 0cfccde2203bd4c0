-- Closings per zone and calendar month of closing over the whole years 2015 to 2018.
WITH cur AS (
  SELECT f.*, l.zone, f.last_price / f.total_area AS ppm,
         f.first_day_exposition + CAST(floor(f.days_exposition) AS INTEGER) AS close_date
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  LEFT JOIN localities l USING (locality_id)
), zones AS (SELECT DISTINCT zone FROM cur),
spine AS (SELECT zone, m AS cal_month FROM zones, range(1, 13) t(m)),
ev AS (SELECT zone, month(close_date) AS cal_month, ppm FROM cur
       WHERE days_exposition IS NOT NULL AND year(close_date) BETWEEN 2015 AND 2018),
agg AS (SELECT zone, cal_month, count(*) AS n, quantile_cont(ppm, 0.5) AS median_ppm FROM ev GROUP BY ALL)
SELECT s.zone, CAST(s.cal_month AS INTEGER) AS cal_month, coalesce(a.n, 0) AS closings, a.median_ppm,
       coalesce(a.n, 0) / nullif(sum(coalesce(a.n, 0)) OVER (PARTITION BY s.zone) / 12, 0) AS seasonal_index
FROM spine s LEFT JOIN agg a ON s.zone IS NOT DISTINCT FROM a.zone AND s.cal_month = a.cal_month
