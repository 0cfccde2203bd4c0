-- Funding per country of the companies.
WITH r AS (SELECT DISTINCT * FROM company_rounds), kr AS (SELECT * FROM r WHERE company_id IN (SELECT company_id FROM companies)), prof AS (
  SELECT c.company_id, c.status, c.category_code, c.country_code, c.name,
         count(kr.funding_round_id) AS rounds,
         count(kr.funding_round_id) FILTER (WHERE kr.raised_amount > 0) AS disclosed,
         coalesce(sum(kr.raised_amount), 0) AS total_raised,
         min(kr.funded_at) AS first_round, max(kr.funded_at) AS last_round
  FROM companies c LEFT JOIN kr USING (company_id)
  GROUP BY c.company_id, c.status, c.category_code, c.country_code, c.name
)
SELECT country_code, count(*) AS companies, count(*) FILTER (WHERE rounds > 0) / count(*) AS funded_share,
       sum(total_raised) AS total_raised,
       quantile_cont(total_raised, 0.5) FILTER (WHERE rounds > 0) AS median_company_raised,
       count(*) FILTER (WHERE status = 'operating') / count(*) AS share_operating
FROM prof GROUP BY country_code
