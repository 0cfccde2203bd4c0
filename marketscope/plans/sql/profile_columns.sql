-- Column profile of the raw listing table, repeats included.
SELECT 'ad_id' AS column_name, count(*) AS row_count, count(*) - count(ad_id) AS null_count,
       count(DISTINCT ad_id) AS distinct_count, CAST(min(ad_id) AS DOUBLE) AS min_value, CAST(max(ad_id) AS DOUBLE) AS max_value, avg(ad_id) AS mean_value, stddev_samp(ad_id) AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'exported_at' AS column_name, count(*) AS row_count, count(*) - count(exported_at) AS null_count,
       count(DISTINCT exported_at) AS distinct_count, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean_value, NULL::DOUBLE AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) AS row_count, count(*) - count(loaded_at) AS null_count,
       count(DISTINCT loaded_at) AS distinct_count, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean_value, NULL::DOUBLE AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'locality_id' AS column_name, count(*) AS row_count, count(*) - count(locality_id) AS null_count,
       count(DISTINCT locality_id) AS distinct_count, CAST(min(locality_id) AS DOUBLE) AS min_value, CAST(max(locality_id) AS DOUBLE) AS max_value, avg(locality_id) AS mean_value, stddev_samp(locality_id) AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'first_day_exposition' AS column_name, count(*) AS row_count, count(*) - count(first_day_exposition) AS null_count,
       count(DISTINCT first_day_exposition) AS distinct_count, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean_value, NULL::DOUBLE AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'days_exposition' AS column_name, count(*) AS row_count, count(*) - count(days_exposition) AS null_count,
       count(DISTINCT days_exposition) AS distinct_count, CAST(min(days_exposition) AS DOUBLE) AS min_value, CAST(max(days_exposition) AS DOUBLE) AS max_value, avg(days_exposition) AS mean_value, stddev_samp(days_exposition) AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'last_price' AS column_name, count(*) AS row_count, count(*) - count(last_price) AS null_count,
       count(DISTINCT last_price) AS distinct_count, CAST(min(last_price) AS DOUBLE) AS min_value, CAST(max(last_price) AS DOUBLE) AS max_value, avg(last_price) AS mean_value, stddev_samp(last_price) AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'total_area' AS column_name, count(*) AS row_count, count(*) - count(total_area) AS null_count,
       count(DISTINCT total_area) AS distinct_count, CAST(min(total_area) AS DOUBLE) AS min_value, CAST(max(total_area) AS DOUBLE) AS max_value, avg(total_area) AS mean_value, stddev_samp(total_area) AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'living_area' AS column_name, count(*) AS row_count, count(*) - count(living_area) AS null_count,
       count(DISTINCT living_area) AS distinct_count, CAST(min(living_area) AS DOUBLE) AS min_value, CAST(max(living_area) AS DOUBLE) AS max_value, avg(living_area) AS mean_value, stddev_samp(living_area) AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'kitchen_area' AS column_name, count(*) AS row_count, count(*) - count(kitchen_area) AS null_count,
       count(DISTINCT kitchen_area) AS distinct_count, CAST(min(kitchen_area) AS DOUBLE) AS min_value, CAST(max(kitchen_area) AS DOUBLE) AS max_value, avg(kitchen_area) AS mean_value, stddev_samp(kitchen_area) AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'rooms' AS column_name, count(*) AS row_count, count(*) - count(rooms) AS null_count,
       count(DISTINCT rooms) AS distinct_count, CAST(min(rooms) AS DOUBLE) AS min_value, CAST(max(rooms) AS DOUBLE) AS max_value, avg(rooms) AS mean_value, stddev_samp(rooms) AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'ceiling_height' AS column_name, count(*) AS row_count, count(*) - count(ceiling_height) AS null_count,
       count(DISTINCT ceiling_height) AS distinct_count, CAST(min(ceiling_height) AS DOUBLE) AS min_value, CAST(max(ceiling_height) AS DOUBLE) AS max_value, avg(ceiling_height) AS mean_value, stddev_samp(ceiling_height) AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'floors_total' AS column_name, count(*) AS row_count, count(*) - count(floors_total) AS null_count,
       count(DISTINCT floors_total) AS distinct_count, CAST(min(floors_total) AS DOUBLE) AS min_value, CAST(max(floors_total) AS DOUBLE) AS max_value, avg(floors_total) AS mean_value, stddev_samp(floors_total) AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'floor' AS column_name, count(*) AS row_count, count(*) - count(floor) AS null_count,
       count(DISTINCT floor) AS distinct_count, CAST(min(floor) AS DOUBLE) AS min_value, CAST(max(floor) AS DOUBLE) AS max_value, avg(floor) AS mean_value, stddev_samp(floor) AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'is_apartment' AS column_name, count(*) AS row_count, count(*) - count(is_apartment) AS null_count,
       count(DISTINCT is_apartment) AS distinct_count, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean_value, NULL::DOUBLE AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'studio' AS column_name, count(*) AS row_count, count(*) - count(studio) AS null_count,
       count(DISTINCT studio) AS distinct_count, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean_value, NULL::DOUBLE AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'open_plan' AS column_name, count(*) AS row_count, count(*) - count(open_plan) AS null_count,
       count(DISTINCT open_plan) AS distinct_count, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean_value, NULL::DOUBLE AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'balcony' AS column_name, count(*) AS row_count, count(*) - count(balcony) AS null_count,
       count(DISTINCT balcony) AS distinct_count, CAST(min(balcony) AS DOUBLE) AS min_value, CAST(max(balcony) AS DOUBLE) AS max_value, avg(balcony) AS mean_value, stddev_samp(balcony) AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'airports_nearest' AS column_name, count(*) AS row_count, count(*) - count(airports_nearest) AS null_count,
       count(DISTINCT airports_nearest) AS distinct_count, CAST(min(airports_nearest) AS DOUBLE) AS min_value, CAST(max(airports_nearest) AS DOUBLE) AS max_value, avg(airports_nearest) AS mean_value, stddev_samp(airports_nearest) AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'city_centers_nearest' AS column_name, count(*) AS row_count, count(*) - count(city_centers_nearest) AS null_count,
       count(DISTINCT city_centers_nearest) AS distinct_count, CAST(min(city_centers_nearest) AS DOUBLE) AS min_value, CAST(max(city_centers_nearest) AS DOUBLE) AS max_value, avg(city_centers_nearest) AS mean_value, stddev_samp(city_centers_nearest) AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'parks_around3000' AS column_name, count(*) AS row_count, count(*) - count(parks_around3000) AS null_count,
       count(DISTINCT parks_around3000) AS distinct_count, CAST(min(parks_around3000) AS DOUBLE) AS min_value, CAST(max(parks_around3000) AS DOUBLE) AS max_value, avg(parks_around3000) AS mean_value, stddev_samp(parks_around3000) AS stddev_value
FROM flat_ads
UNION ALL
SELECT 'description' AS column_name, count(*) AS row_count, count(*) - count(description) AS null_count,
       count(DISTINCT description) AS distinct_count, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean_value, NULL::DOUBLE AS stddev_value
FROM flat_ads
