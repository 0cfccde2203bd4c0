-- Median price per m² by room count and publication year.
WITH cur AS (
  SELECT * FROM flat_ads
  QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1
), m AS (
  SELECT rooms, year(first_day_exposition) AS y, quantile_cont(last_price / total_area, 0.5) AS v
  FROM cur GROUP BY ALL
)
SELECT r.rooms, max(v) FILTER (WHERE y = 2014) AS y2014,
       max(v) FILTER (WHERE y = 2015) AS y2015,
       max(v) FILTER (WHERE y = 2016) AS y2016,
       max(v) FILTER (WHERE y = 2017) AS y2017,
       max(v) FILTER (WHERE y = 2018) AS y2018,
       max(v) FILTER (WHERE y = 2019) AS y2019
FROM (SELECT DISTINCT rooms FROM cur) r LEFT JOIN m ON r.rooms IS NOT DISTINCT FROM m.rooms
GROUP BY r.rooms
