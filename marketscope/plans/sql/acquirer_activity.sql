-- Deals per acquiring company.
SELECT acquiring_company_id, acquiring_company_id IN (SELECT company_id FROM companies) AS known,
       count(*) AS deals, count(*) FILTER (WHERE price_amount > 1) AS disclosed,
       coalesce(sum(price_amount) FILTER (WHERE price_amount > 1), 0) AS total_price,
       quantile_cont(price_amount, 0.5) FILTER (WHERE price_amount > 1) AS median_price,
       min(acquired_at) AS first_deal, max(acquired_at) AS last_deal
FROM company_deals GROUP BY acquiring_company_id
