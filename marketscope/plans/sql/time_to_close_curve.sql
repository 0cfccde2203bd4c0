-- Kaplan-Meier share of listings still open per housing segment.
WITH cur AS (SELECT f.*, l.zone FROM (SELECT * FROM flat_ads QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY exported_at DESC) = 1) f
             LEFT JOIN localities l USING (locality_id)),
t AS (SELECT zone, rooms, days_exposition IS NOT NULL AS ended,
             greatest(0, coalesce(floor(days_exposition)::INT, exported_at::DATE - first_day_exposition))::INT AS days FROM cur),
g AS (SELECT zone, rooms, days, count(*) AS n, count(*) FILTER (WHERE ended) AS d FROM t GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY zone, rooms ORDER BY days DESC) AS at_risk FROM g),
s AS (SELECT *, product(1 - d / at_risk) OVER (PARTITION BY zone, rooms ORDER BY days) AS open FROM r)
SELECT zone, rooms, sum(n)::BIGINT AS listings, sum(d)::BIGINT AS closed,
       coalesce(min(open) FILTER (WHERE days <= 30), 1) AS open_30, coalesce(min(open) FILTER (WHERE days <= 90), 1) AS open_90,
       coalesce(min(open) FILTER (WHERE days <= 180), 1) AS open_180, min(days) FILTER (WHERE open <= 0.5 + 1e-9) AS median_days
FROM s GROUP BY zone, rooms
