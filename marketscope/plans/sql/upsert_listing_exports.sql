-- Newest snapshot of every listing after all export batches.
SELECT ad_id, exported_at, loaded_at, last_price, days_exposition FROM flat_ads
QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1
