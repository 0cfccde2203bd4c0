-- Box-plot figures of listing prices per room count.
WITH cur AS (
  SELECT * FROM flat_ads
  QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1
), q AS (
  SELECT rooms, quantile_cont(last_price, 0.25) AS q1, quantile_cont(last_price, 0.5) AS med,
         quantile_cont(last_price, 0.75) AS q3
  FROM cur GROUP BY rooms
)
SELECT c.rooms, count(*) AS listings, any_value(q1) AS q1, any_value(med) AS "median", any_value(q3) AS q3,
       min(last_price) FILTER (WHERE last_price >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(last_price) FILTER (WHERE last_price <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE last_price < q1 - 1.5 * (q3 - q1) OR last_price > q3 + 1.5 * (q3 - q1)) AS outliers
FROM cur c JOIN q ON c.rooms IS NOT DISTINCT FROM q.rooms
GROUP BY c.rooms
