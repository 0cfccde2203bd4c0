-- Seats per category; zero seats count as unknown.
WITH s AS (SELECT category, CASE WHEN seats > 0 THEN seats END AS x FROM eateries)
SELECT category, count(*) AS venues, count(x) AS known, CAST(sum(x) AS BIGINT) AS total_seats,
       avg(x) AS mean_seats, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median_seats,
       quantile_cont(x, 0.75) AS q3, 1 - count(x) / count(*) AS share_unknown
FROM s GROUP BY category
