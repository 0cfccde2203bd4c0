-- Listing ids, localities and publication dates with the partition column.
SELECT ad_id, locality_id, first_day_exposition, CAST(year(first_day_exposition) AS INTEGER) AS pub_year
FROM flat_ads
