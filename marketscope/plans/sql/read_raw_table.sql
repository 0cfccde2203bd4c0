-- Every raw listing row with the compared columns.
SELECT ad_id, exported_at, last_price, total_area FROM flat_ads
