-- Lifetime of closed companies and time to first round per category.
WITH r AS (SELECT DISTINCT * FROM company_rounds), f AS (SELECT company_id, min(funded_at) AS fr FROM r GROUP BY company_id)
SELECT category_code, count(closed_at - founded_at) AS closed_known,
       quantile_cont(closed_at - founded_at, 0.5) AS median_life_days,
       quantile_cont(fr - founded_at, 0.5) AS median_days_to_first_round
FROM companies LEFT JOIN f USING (company_id) GROUP BY category_code
