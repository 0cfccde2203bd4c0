-- Top 20 operating, never-acquired, funded startups.
WITH r AS (SELECT DISTINCT * FROM company_rounds), kr AS (SELECT * FROM r WHERE company_id IN (SELECT company_id FROM companies)), prof AS (
  SELECT c.company_id, c.status, c.category_code, c.country_code, c.name,
         count(kr.funding_round_id) AS rounds,
         count(kr.funding_round_id) FILTER (WHERE kr.raised_amount > 0) AS disclosed,
         coalesce(sum(kr.raised_amount), 0) AS total_raised,
         min(kr.funded_at) AS first_round, max(kr.funded_at) AS last_round
  FROM companies c LEFT JOIN kr USING (company_id)
  GROUP BY c.company_id, c.status, c.category_code, c.country_code, c.name
),
er AS (SELECT category_code, count(*) FILTER (WHERE status IN ('acquired', 'ipo')) / count(*) AS exit_rate
       FROM companies GROUP BY category_code),
cand AS (
  SELECT p.*, er.exit_rate FROM prof p LEFT JOIN er ON p.category_code IS NOT DISTINCT FROM er.category_code
  WHERE p.status = 'operating' AND p.rounds > 0
    AND p.company_id NOT IN (SELECT acquired_company_id FROM company_deals)
), rk AS (
  SELECT *, CASE WHEN total_raised IS NULL THEN NULL WHEN count(total_raised) OVER () = 1 THEN 0.0
         ELSE (rank() OVER (ORDER BY total_raised NULLS LAST) - 1) / (count(total_raised) OVER () - 1) END AS p_raised,
         CASE WHEN rounds IS NULL THEN NULL WHEN count(rounds) OVER () = 1 THEN 0.0
         ELSE (rank() OVER (ORDER BY rounds NULLS LAST) - 1) / (count(rounds) OVER () - 1) END AS p_rounds,
         CASE WHEN exit_rate IS NULL THEN NULL WHEN count(exit_rate) OVER () = 1 THEN 0.0
         ELSE (rank() OVER (ORDER BY exit_rate NULLS LAST) - 1) / (count(exit_rate) OVER () - 1) END AS p_exit
  FROM cand
), sc AS (
  SELECT *, (coalesce(p_raised, 0) + coalesce(p_rounds, 0) + coalesce(p_exit, 0))
            / nullif((p_raised IS NOT NULL)::INT + (p_rounds IS NOT NULL)::INT + (p_exit IS NOT NULL)::INT, 0) AS score
  FROM rk
)
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, company_id) AS INTEGER) AS position, company_id, name,
       total_raised, rounds, exit_rate, p_raised, p_rounds, p_exit, score
FROM sc ORDER BY score DESC NULLS LAST, company_id LIMIT 20
