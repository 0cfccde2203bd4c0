-- Rounds, totals, median disclosed round and growth per category and year.
WITH r AS (SELECT DISTINCT * FROM company_rounds), x AS (
  SELECT r.*, c.category_code, year(funded_at) AS y FROM r JOIN companies c USING (company_id)
  WHERE funded_at IS NOT NULL
), span AS (SELECT category_code, min(y) AS y0, max(y) AS y1 FROM x GROUP BY category_code),
spine AS (SELECT category_code, g AS y FROM span, generate_series(y0, y1) t(g)),
agg AS (SELECT category_code, y, count(*) AS n, sum(raised_amount) AS total,
               quantile_cont(raised_amount, 0.5) FILTER (WHERE raised_amount > 0) AS med
        FROM x GROUP BY ALL),
j AS (
  SELECT s.category_code, CAST(s.y AS INTEGER) AS funded_year, coalesce(a.n, 0) AS rounds,
         coalesce(a.total, 0) AS total_raised, a.med AS median_round
  FROM spine s LEFT JOIN agg a ON s.category_code IS NOT DISTINCT FROM a.category_code AND s.y = a.y
)
SELECT *, total_raised / nullif(lag(total_raised) OVER (PARTITION BY category_code ORDER BY funded_year), 0) - 1 AS growth
FROM j
