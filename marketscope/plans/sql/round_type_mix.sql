-- Rounds per year and round type.
WITH r AS (SELECT DISTINCT * FROM company_rounds),
y AS (SELECT *, CAST(year(funded_at) AS INTEGER) AS funded_year FROM r WHERE funded_at IS NOT NULL)
SELECT funded_year, funding_round_type, count(*) AS rounds,
       count(*) / sum(count(*)) OVER (PARTITION BY funded_year) AS share,
       quantile_cont(raised_amount, 0.5) FILTER (WHERE raised_amount > 0) AS median_raised,
       avg(participants) AS mean_participants
FROM y GROUP BY funded_year, funding_round_type
