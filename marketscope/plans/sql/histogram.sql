-- Closed listings by days on market in 20 equal-width bins, empty bins included.
WITH cur AS (
  SELECT * FROM flat_ads
  QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1
), v AS (SELECT days_exposition AS x FROM cur WHERE days_exposition IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM v),
b AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / w) AS INTEGER) + 1, 20) END AS bin
  FROM v, r
),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
s AS (SELECT CAST(i AS INTEGER) AS bin FROM r, generate_series(1, 20) t(i)
      WHERE i <= CASE WHEN hi = lo THEN 1 ELSE 20 END)
SELECT s.bin, lo + (s.bin - 1) * w AS bin_low, lo + (s.bin - 1) * w + w AS bin_high,
       coalesce(n, 0) AS listings
FROM s CROSS JOIN r LEFT JOIN c ON c.bin = s.bin
