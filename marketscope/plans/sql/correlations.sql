-- Pearson correlation of each pair of numeric listing attributes.
WITH cur AS (
  SELECT * FROM flat_ads
  QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1
)
SELECT 'last_price' AS col_a, 'total_area' AS col_b, count(*) FILTER (WHERE last_price IS NOT NULL AND total_area IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE last_price IS NOT NULL AND total_area IS NOT NULL) >= 2 THEN corr(last_price, total_area) END AS r FROM cur
UNION ALL
SELECT 'last_price' AS col_a, 'living_area' AS col_b, count(*) FILTER (WHERE last_price IS NOT NULL AND living_area IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE last_price IS NOT NULL AND living_area IS NOT NULL) >= 2 THEN corr(last_price, living_area) END AS r FROM cur
UNION ALL
SELECT 'last_price' AS col_a, 'kitchen_area' AS col_b, count(*) FILTER (WHERE last_price IS NOT NULL AND kitchen_area IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE last_price IS NOT NULL AND kitchen_area IS NOT NULL) >= 2 THEN corr(last_price, kitchen_area) END AS r FROM cur
UNION ALL
SELECT 'last_price' AS col_a, 'rooms' AS col_b, count(*) FILTER (WHERE last_price IS NOT NULL AND rooms IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE last_price IS NOT NULL AND rooms IS NOT NULL) >= 2 THEN corr(last_price, rooms) END AS r FROM cur
UNION ALL
SELECT 'last_price' AS col_a, 'ceiling_height' AS col_b, count(*) FILTER (WHERE last_price IS NOT NULL AND ceiling_height IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE last_price IS NOT NULL AND ceiling_height IS NOT NULL) >= 2 THEN corr(last_price, ceiling_height) END AS r FROM cur
UNION ALL
SELECT 'last_price' AS col_a, 'floor' AS col_b, count(*) FILTER (WHERE last_price IS NOT NULL AND floor IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE last_price IS NOT NULL AND floor IS NOT NULL) >= 2 THEN corr(last_price, floor) END AS r FROM cur
UNION ALL
SELECT 'last_price' AS col_a, 'floors_total' AS col_b, count(*) FILTER (WHERE last_price IS NOT NULL AND floors_total IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE last_price IS NOT NULL AND floors_total IS NOT NULL) >= 2 THEN corr(last_price, floors_total) END AS r FROM cur
UNION ALL
SELECT 'last_price' AS col_a, 'days_exposition' AS col_b, count(*) FILTER (WHERE last_price IS NOT NULL AND days_exposition IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE last_price IS NOT NULL AND days_exposition IS NOT NULL) >= 2 THEN corr(last_price, days_exposition) END AS r FROM cur
UNION ALL
SELECT 'last_price' AS col_a, 'city_centers_nearest' AS col_b, count(*) FILTER (WHERE last_price IS NOT NULL AND city_centers_nearest IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE last_price IS NOT NULL AND city_centers_nearest IS NOT NULL) >= 2 THEN corr(last_price, city_centers_nearest) END AS r FROM cur
UNION ALL
SELECT 'total_area' AS col_a, 'living_area' AS col_b, count(*) FILTER (WHERE total_area IS NOT NULL AND living_area IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE total_area IS NOT NULL AND living_area IS NOT NULL) >= 2 THEN corr(total_area, living_area) END AS r FROM cur
UNION ALL
SELECT 'total_area' AS col_a, 'kitchen_area' AS col_b, count(*) FILTER (WHERE total_area IS NOT NULL AND kitchen_area IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE total_area IS NOT NULL AND kitchen_area IS NOT NULL) >= 2 THEN corr(total_area, kitchen_area) END AS r FROM cur
UNION ALL
SELECT 'total_area' AS col_a, 'rooms' AS col_b, count(*) FILTER (WHERE total_area IS NOT NULL AND rooms IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE total_area IS NOT NULL AND rooms IS NOT NULL) >= 2 THEN corr(total_area, rooms) END AS r FROM cur
UNION ALL
SELECT 'total_area' AS col_a, 'ceiling_height' AS col_b, count(*) FILTER (WHERE total_area IS NOT NULL AND ceiling_height IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE total_area IS NOT NULL AND ceiling_height IS NOT NULL) >= 2 THEN corr(total_area, ceiling_height) END AS r FROM cur
UNION ALL
SELECT 'total_area' AS col_a, 'floor' AS col_b, count(*) FILTER (WHERE total_area IS NOT NULL AND floor IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE total_area IS NOT NULL AND floor IS NOT NULL) >= 2 THEN corr(total_area, floor) END AS r FROM cur
UNION ALL
SELECT 'total_area' AS col_a, 'floors_total' AS col_b, count(*) FILTER (WHERE total_area IS NOT NULL AND floors_total IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE total_area IS NOT NULL AND floors_total IS NOT NULL) >= 2 THEN corr(total_area, floors_total) END AS r FROM cur
UNION ALL
SELECT 'total_area' AS col_a, 'days_exposition' AS col_b, count(*) FILTER (WHERE total_area IS NOT NULL AND days_exposition IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE total_area IS NOT NULL AND days_exposition IS NOT NULL) >= 2 THEN corr(total_area, days_exposition) END AS r FROM cur
UNION ALL
SELECT 'total_area' AS col_a, 'city_centers_nearest' AS col_b, count(*) FILTER (WHERE total_area IS NOT NULL AND city_centers_nearest IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE total_area IS NOT NULL AND city_centers_nearest IS NOT NULL) >= 2 THEN corr(total_area, city_centers_nearest) END AS r FROM cur
UNION ALL
SELECT 'living_area' AS col_a, 'kitchen_area' AS col_b, count(*) FILTER (WHERE living_area IS NOT NULL AND kitchen_area IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE living_area IS NOT NULL AND kitchen_area IS NOT NULL) >= 2 THEN corr(living_area, kitchen_area) END AS r FROM cur
UNION ALL
SELECT 'living_area' AS col_a, 'rooms' AS col_b, count(*) FILTER (WHERE living_area IS NOT NULL AND rooms IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE living_area IS NOT NULL AND rooms IS NOT NULL) >= 2 THEN corr(living_area, rooms) END AS r FROM cur
UNION ALL
SELECT 'living_area' AS col_a, 'ceiling_height' AS col_b, count(*) FILTER (WHERE living_area IS NOT NULL AND ceiling_height IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE living_area IS NOT NULL AND ceiling_height IS NOT NULL) >= 2 THEN corr(living_area, ceiling_height) END AS r FROM cur
UNION ALL
SELECT 'living_area' AS col_a, 'floor' AS col_b, count(*) FILTER (WHERE living_area IS NOT NULL AND floor IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE living_area IS NOT NULL AND floor IS NOT NULL) >= 2 THEN corr(living_area, floor) END AS r FROM cur
UNION ALL
SELECT 'living_area' AS col_a, 'floors_total' AS col_b, count(*) FILTER (WHERE living_area IS NOT NULL AND floors_total IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE living_area IS NOT NULL AND floors_total IS NOT NULL) >= 2 THEN corr(living_area, floors_total) END AS r FROM cur
UNION ALL
SELECT 'living_area' AS col_a, 'days_exposition' AS col_b, count(*) FILTER (WHERE living_area IS NOT NULL AND days_exposition IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE living_area IS NOT NULL AND days_exposition IS NOT NULL) >= 2 THEN corr(living_area, days_exposition) END AS r FROM cur
UNION ALL
SELECT 'living_area' AS col_a, 'city_centers_nearest' AS col_b, count(*) FILTER (WHERE living_area IS NOT NULL AND city_centers_nearest IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE living_area IS NOT NULL AND city_centers_nearest IS NOT NULL) >= 2 THEN corr(living_area, city_centers_nearest) END AS r FROM cur
UNION ALL
SELECT 'kitchen_area' AS col_a, 'rooms' AS col_b, count(*) FILTER (WHERE kitchen_area IS NOT NULL AND rooms IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE kitchen_area IS NOT NULL AND rooms IS NOT NULL) >= 2 THEN corr(kitchen_area, rooms) END AS r FROM cur
UNION ALL
SELECT 'kitchen_area' AS col_a, 'ceiling_height' AS col_b, count(*) FILTER (WHERE kitchen_area IS NOT NULL AND ceiling_height IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE kitchen_area IS NOT NULL AND ceiling_height IS NOT NULL) >= 2 THEN corr(kitchen_area, ceiling_height) END AS r FROM cur
UNION ALL
SELECT 'kitchen_area' AS col_a, 'floor' AS col_b, count(*) FILTER (WHERE kitchen_area IS NOT NULL AND floor IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE kitchen_area IS NOT NULL AND floor IS NOT NULL) >= 2 THEN corr(kitchen_area, floor) END AS r FROM cur
UNION ALL
SELECT 'kitchen_area' AS col_a, 'floors_total' AS col_b, count(*) FILTER (WHERE kitchen_area IS NOT NULL AND floors_total IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE kitchen_area IS NOT NULL AND floors_total IS NOT NULL) >= 2 THEN corr(kitchen_area, floors_total) END AS r FROM cur
UNION ALL
SELECT 'kitchen_area' AS col_a, 'days_exposition' AS col_b, count(*) FILTER (WHERE kitchen_area IS NOT NULL AND days_exposition IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE kitchen_area IS NOT NULL AND days_exposition IS NOT NULL) >= 2 THEN corr(kitchen_area, days_exposition) END AS r FROM cur
UNION ALL
SELECT 'kitchen_area' AS col_a, 'city_centers_nearest' AS col_b, count(*) FILTER (WHERE kitchen_area IS NOT NULL AND city_centers_nearest IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE kitchen_area IS NOT NULL AND city_centers_nearest IS NOT NULL) >= 2 THEN corr(kitchen_area, city_centers_nearest) END AS r FROM cur
UNION ALL
SELECT 'rooms' AS col_a, 'ceiling_height' AS col_b, count(*) FILTER (WHERE rooms IS NOT NULL AND ceiling_height IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE rooms IS NOT NULL AND ceiling_height IS NOT NULL) >= 2 THEN corr(rooms, ceiling_height) END AS r FROM cur
UNION ALL
SELECT 'rooms' AS col_a, 'floor' AS col_b, count(*) FILTER (WHERE rooms IS NOT NULL AND floor IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE rooms IS NOT NULL AND floor IS NOT NULL) >= 2 THEN corr(rooms, floor) END AS r FROM cur
UNION ALL
SELECT 'rooms' AS col_a, 'floors_total' AS col_b, count(*) FILTER (WHERE rooms IS NOT NULL AND floors_total IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE rooms IS NOT NULL AND floors_total IS NOT NULL) >= 2 THEN corr(rooms, floors_total) END AS r FROM cur
UNION ALL
SELECT 'rooms' AS col_a, 'days_exposition' AS col_b, count(*) FILTER (WHERE rooms IS NOT NULL AND days_exposition IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE rooms IS NOT NULL AND days_exposition IS NOT NULL) >= 2 THEN corr(rooms, days_exposition) END AS r FROM cur
UNION ALL
SELECT 'rooms' AS col_a, 'city_centers_nearest' AS col_b, count(*) FILTER (WHERE rooms IS NOT NULL AND city_centers_nearest IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE rooms IS NOT NULL AND city_centers_nearest IS NOT NULL) >= 2 THEN corr(rooms, city_centers_nearest) END AS r FROM cur
UNION ALL
SELECT 'ceiling_height' AS col_a, 'floor' AS col_b, count(*) FILTER (WHERE ceiling_height IS NOT NULL AND floor IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE ceiling_height IS NOT NULL AND floor IS NOT NULL) >= 2 THEN corr(ceiling_height, floor) END AS r FROM cur
UNION ALL
SELECT 'ceiling_height' AS col_a, 'floors_total' AS col_b, count(*) FILTER (WHERE ceiling_height IS NOT NULL AND floors_total IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE ceiling_height IS NOT NULL AND floors_total IS NOT NULL) >= 2 THEN corr(ceiling_height, floors_total) END AS r FROM cur
UNION ALL
SELECT 'ceiling_height' AS col_a, 'days_exposition' AS col_b, count(*) FILTER (WHERE ceiling_height IS NOT NULL AND days_exposition IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE ceiling_height IS NOT NULL AND days_exposition IS NOT NULL) >= 2 THEN corr(ceiling_height, days_exposition) END AS r FROM cur
UNION ALL
SELECT 'ceiling_height' AS col_a, 'city_centers_nearest' AS col_b, count(*) FILTER (WHERE ceiling_height IS NOT NULL AND city_centers_nearest IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE ceiling_height IS NOT NULL AND city_centers_nearest IS NOT NULL) >= 2 THEN corr(ceiling_height, city_centers_nearest) END AS r FROM cur
UNION ALL
SELECT 'floor' AS col_a, 'floors_total' AS col_b, count(*) FILTER (WHERE floor IS NOT NULL AND floors_total IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE floor IS NOT NULL AND floors_total IS NOT NULL) >= 2 THEN corr(floor, floors_total) END AS r FROM cur
UNION ALL
SELECT 'floor' AS col_a, 'days_exposition' AS col_b, count(*) FILTER (WHERE floor IS NOT NULL AND days_exposition IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE floor IS NOT NULL AND days_exposition IS NOT NULL) >= 2 THEN corr(floor, days_exposition) END AS r FROM cur
UNION ALL
SELECT 'floor' AS col_a, 'city_centers_nearest' AS col_b, count(*) FILTER (WHERE floor IS NOT NULL AND city_centers_nearest IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE floor IS NOT NULL AND city_centers_nearest IS NOT NULL) >= 2 THEN corr(floor, city_centers_nearest) END AS r FROM cur
UNION ALL
SELECT 'floors_total' AS col_a, 'days_exposition' AS col_b, count(*) FILTER (WHERE floors_total IS NOT NULL AND days_exposition IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE floors_total IS NOT NULL AND days_exposition IS NOT NULL) >= 2 THEN corr(floors_total, days_exposition) END AS r FROM cur
UNION ALL
SELECT 'floors_total' AS col_a, 'city_centers_nearest' AS col_b, count(*) FILTER (WHERE floors_total IS NOT NULL AND city_centers_nearest IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE floors_total IS NOT NULL AND city_centers_nearest IS NOT NULL) >= 2 THEN corr(floors_total, city_centers_nearest) END AS r FROM cur
UNION ALL
SELECT 'days_exposition' AS col_a, 'city_centers_nearest' AS col_b, count(*) FILTER (WHERE days_exposition IS NOT NULL AND city_centers_nearest IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE days_exposition IS NOT NULL AND city_centers_nearest IS NOT NULL) >= 2 THEN corr(days_exposition, city_centers_nearest) END AS r FROM cur
