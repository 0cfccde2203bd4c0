-- Holding time and price multiple of companies that were bought and sold on.
WITH d AS (SELECT *, lag(acquired_at) OVER w AS bought_at, lag(price_amount) OVER w AS bought
           FROM company_deals WHERE acquired_at IS NOT NULL
           WINDOW w AS (PARTITION BY acquired_company_id ORDER BY acquired_at, acquisition_id)),
r AS (SELECT c.category_code, acquired_at - bought_at AS held,
             CASE WHEN price_amount > 1 AND bought > 1 THEN price_amount / bought END AS multiple
      FROM d LEFT JOIN companies c ON c.company_id = acquired_company_id WHERE bought_at IS NOT NULL)
SELECT category_code, count(*) AS resales, quantile_cont(held, 0.5) AS median_days_held, count(multiple) AS priced,
       quantile_cont(multiple, 0.5) AS median_multiple,
       count(*) FILTER (WHERE multiple > 1) / nullif(count(multiple), 0) AS share_gain
FROM r GROUP BY category_code
