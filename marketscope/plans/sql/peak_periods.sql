-- Seller and buyer activity ranks per zone and calendar month.
WITH cur AS (
  SELECT f.*, l.zone, f.last_price / f.total_area AS ppm,
         f.first_day_exposition + CAST(floor(f.days_exposition) AS INTEGER) AS close_date
  FROM (SELECT * FROM flat_ads
        QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
  LEFT JOIN localities l USING (locality_id)
), zones AS (SELECT DISTINCT zone FROM cur),
spine AS (SELECT zone, m AS cal_month FROM zones, range(1, 13) t(m)),
pub AS (SELECT zone, month(first_day_exposition) AS cal_month, count(*) AS n FROM cur
        WHERE year(first_day_exposition) BETWEEN 2015 AND 2018 GROUP BY ALL),
clo AS (SELECT zone, month(close_date) AS cal_month, count(*) AS n FROM cur
        WHERE days_exposition IS NOT NULL AND year(close_date) BETWEEN 2015 AND 2018 GROUP BY ALL),
j AS (
  SELECT s.zone, CAST(s.cal_month AS INTEGER) AS cal_month, coalesce(p.n, 0) AS publications,
         coalesce(c.n, 0) AS closings
  FROM spine s
  LEFT JOIN pub p ON s.zone IS NOT DISTINCT FROM p.zone AND s.cal_month = p.cal_month
  LEFT JOIN clo c ON s.zone IS NOT DISTINCT FROM c.zone AND s.cal_month = c.cal_month
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY zone ORDER BY publications DESC) AS INTEGER) AS seller_rank,
            CAST(rank() OVER (PARTITION BY zone ORDER BY closings DESC) AS INTEGER) AS buyer_rank
  FROM j
)
SELECT zone, cal_month, publications, closings, seller_rank, buyer_rank,
       seller_rank <= 3 AS seller_peak, buyer_rank <= 3 AS buyer_peak,
       closings / nullif(publications, 0) AS closings_per_publication
FROM r
