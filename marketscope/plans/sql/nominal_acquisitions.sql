-- Per category of the acquired company: deals, nominal-price deals (price 1)
-- and those of companies that had raised money, with what they had raised.
WITH r AS (SELECT DISTINCT * FROM company_rounds),
raised AS (SELECT company_id, sum(raised_amount) AS total_raised FROM r GROUP BY company_id),
d AS (
  SELECT c.category_code, d.price_amount, raised.total_raised,
         d.price_amount = 1 AND coalesce(raised.total_raised, 0) > 0 AS funded_nominal
  FROM company_deals d
  LEFT JOIN companies c ON c.company_id = d.acquired_company_id
  LEFT JOIN raised ON raised.company_id = d.acquired_company_id)
SELECT category_code, count(*) AS deals, count(*) FILTER (WHERE price_amount = 1) AS nominal_deals,
       count(*) FILTER (WHERE price_amount = 1) / count(*) AS nominal_share,
       count(*) FILTER (WHERE funded_nominal) AS funded_nominal,
       coalesce(sum(total_raised) FILTER (WHERE funded_nominal), 0) AS raised_of_funded_nominal,
       quantile_cont(total_raised, 0.5) FILTER (WHERE funded_nominal) AS median_raised
FROM d GROUP BY category_code
