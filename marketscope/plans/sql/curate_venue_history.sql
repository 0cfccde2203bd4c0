-- One history per venue of the quarterly snapshots.
WITH s AS (SELECT DISTINCT venue_id, snapshot_on, trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS name, category, district, chain
      FROM eatery_snapshots),
q AS (SELECT DISTINCT snapshot_on FROM s),
v AS (SELECT venue_id, arg_max(name, snapshot_on) AS name, arg_max(category, snapshot_on) AS category,
             arg_max(district, snapshot_on) AS district, arg_max(chain, snapshot_on) AS chain,
             min(snapshot_on) AS first_seen, max(snapshot_on) AS last_seen,
             count(DISTINCT snapshot_on) AS seen, count(DISTINCT name) AS names
      FROM s GROUP BY venue_id),
o AS (SELECT *, first_seen > (SELECT min(snapshot_on) FROM q) AS opening_known,
             venue_id IN (SELECT venue_id FROM eateries) OR last_seen = (SELECT max(snapshot_on) FROM q) AS open_now
      FROM v),
h AS (SELECT *, CASE WHEN NOT open_now THEN (SELECT min(snapshot_on) FROM q WHERE snapshot_on > last_seen) END AS closed_by
      FROM o)
SELECT venue_id, name, category, district, chain, first_seen, last_seen, opening_known, open_now, closed_by,
       (SELECT count(*) FROM q WHERE snapshot_on BETWEEN first_seen AND last_seen) - seen AS missed, names
FROM h
