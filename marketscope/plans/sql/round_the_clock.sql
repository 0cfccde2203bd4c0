-- Share of venues open round the clock and with unknown hours.
SELECT category, count(*) AS venues,
       count(*) FILTER (WHERE contains(lower(hours), 'круглосуточно')) / count(*) AS share_24h,
       count(*) FILTER (WHERE hours IS NULL) / count(*) AS share_unknown
FROM eateries GROUP BY category
