-- Share of newly opened venues still open after one, two and three years.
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
SELECT category, chain, count(*) AS opened, count(closed_by) AS closed,
       count(*) FILTER (WHERE first_seen + INTERVAL 1 YEAR <= latest AND (closed_by IS NULL OR closed_by > first_seen + INTERVAL 1 YEAR))
         / nullif(count(*) FILTER (WHERE first_seen + INTERVAL 1 YEAR <= latest), 0) AS open_1y,
       count(*) FILTER (WHERE first_seen + INTERVAL 2 YEAR <= latest AND (closed_by IS NULL OR closed_by > first_seen + INTERVAL 2 YEAR))
         / nullif(count(*) FILTER (WHERE first_seen + INTERVAL 2 YEAR <= latest), 0) AS open_2y,
       count(*) FILTER (WHERE first_seen + INTERVAL 3 YEAR <= latest AND (closed_by IS NULL OR closed_by > first_seen + INTERVAL 3 YEAR))
         / nullif(count(*) FILTER (WHERE first_seen + INTERVAL 3 YEAR <= latest), 0) AS open_3y
FROM h, (SELECT max(snapshot_on) AS latest FROM q) WHERE opening_known GROUP BY category, chain
