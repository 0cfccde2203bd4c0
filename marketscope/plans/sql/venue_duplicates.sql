-- Venues sharing a name and address after folding case and spacing.
WITH k AS (SELECT venue_id, trim(regexp_replace(lower(nfc_normalize(name)), '\s+', ' ', 'g')) AS n, trim(regexp_replace(lower(nfc_normalize(address)), '\s+', ' ', 'g')) AS a FROM eateries)
SELECT venue_id, count(*) OVER (PARTITION BY n, a) AS group_size,
       min(venue_id) OVER (PARTITION BY n, a) AS keep_id,
       venue_id = min(venue_id) OVER (PARTITION BY n, a) AS kept
FROM k
