-- Exit shares and median deal multiple per category.
WITH r AS (SELECT DISTINCT * FROM company_rounds), raised AS (SELECT company_id, sum(raised_amount) AS tr FROM r GROUP BY company_id),
d AS (SELECT * FROM company_deals
      QUALIFY row_number() OVER (PARTITION BY acquired_company_id ORDER BY acquired_at DESC NULLS LAST, acquisition_id DESC) = 1),
pd AS (SELECT c.category_code, d.price_amount / raised.tr AS m
       FROM d JOIN raised ON raised.company_id = d.acquired_company_id
       JOIN companies c ON c.company_id = d.acquired_company_id
       WHERE d.price_amount > 1 AND raised.tr > 0),
pa AS (SELECT category_code, count(*) AS n, quantile_cont(m, 0.5) AS med FROM pd GROUP BY category_code),
sh AS (SELECT category_code, count(*) AS companies,
              count(*) FILTER (WHERE status = 'acquired') / count(*) AS share_acquired,
              count(*) FILTER (WHERE status = 'ipo') / count(*) AS share_ipo,
              count(*) FILTER (WHERE status = 'closed') / count(*) AS share_closed
       FROM companies GROUP BY category_code)
SELECT sh.category_code, companies, share_acquired, share_ipo, share_closed, coalesce(pa.n, 0) AS priced_deals,
       pa.med AS deal_multiple_median
FROM sh LEFT JOIN pa ON sh.category_code IS NOT DISTINCT FROM pa.category_code
