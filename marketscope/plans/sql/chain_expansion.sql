-- Venues opened and closed and districts entered per chain and year.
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
      FROM o),
c AS (SELECT * FROM h WHERE chain = 1),
y AS (SELECT name, unnest(range(year(min(first_seen)), (SELECT year(max(snapshot_on)) + 1 FROM q)))::INT AS year FROM c GROUP BY name),
d AS (SELECT name, district, min(first_seen) AS since FROM c GROUP BY ALL HAVING since > (SELECT min(snapshot_on) FROM q))
SELECT name, year,
       (SELECT count(*) FROM c WHERE c.name = y.name AND opening_known AND year(first_seen) = y.year) AS opened,
       (SELECT count(*) FROM c WHERE c.name = y.name AND year(closed_by) = y.year) AS closed,
       (SELECT count(*) FROM c WHERE c.name = y.name AND year(first_seen) <= y.year
                                 AND (closed_by IS NULL OR year(closed_by) > y.year)) AS venues_end,
       len(entered)::INT AS new_districts, entered
FROM (SELECT *, coalesce((SELECT list(district ORDER BY district) FROM d WHERE d.name = y.name AND year(since) = y.year), []) AS entered
      FROM y) y
