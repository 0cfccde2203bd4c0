-- Company names shared after folding case and spacing.
WITH r AS (SELECT DISTINCT * FROM company_rounds), n AS (SELECT company_id, count(*) AS k FROM r GROUP BY company_id),
c AS (SELECT company_id, trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS norm, coalesce(n.k, 0) AS k
      FROM companies LEFT JOIN n USING (company_id))
SELECT norm, count(*) AS companies, list_sort(list(company_id)) AS ids,
       arg_min(company_id, (-k, company_id)) AS keep_id
FROM c GROUP BY norm HAVING count(*) >= 2
