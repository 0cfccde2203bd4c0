-- Distinct rounds with the known flag and undisclosed amounts as null.
WITH r AS (SELECT DISTINCT * FROM company_rounds)
SELECT funding_round_id, company_id, funded_at, CAST(year(funded_at) AS INTEGER) AS funded_year, funding_round_type,
       CASE WHEN raised_amount <> 0 THEN raised_amount END AS raised, participants,
       company_id IN (SELECT company_id FROM companies) AS known
FROM r
