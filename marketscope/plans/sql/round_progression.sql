-- Companies reaching each round, with raises and waiting times.
WITH r AS (SELECT DISTINCT * FROM company_rounds WHERE company_id IN (SELECT company_id FROM companies)),
n AS (SELECT *, row_number() OVER w AS number, lag(funded_at) OVER w AS previous
      FROM r WINDOW w AS (PARTITION BY company_id ORDER BY funded_at NULLS LAST, funding_round_id)),
g AS (SELECT least(number, 4)::INT AS round_no, count(DISTINCT company_id) AS companies, count(*) AS rounds,
             quantile_cont(raised_amount, 0.5) FILTER (WHERE raised_amount > 0) AS median_raised,
             quantile_cont(funded_at - previous, 0.5) AS median_gap_days
      FROM n GROUP BY ALL)
SELECT round_no, companies, companies / (SELECT companies FROM g WHERE round_no = 1) AS share_reaching, rounds,
       median_raised, median_gap_days
FROM g
