-- Payers and item spending per server, gender and age band.
WITH p AS (SELECT DISTINCT * FROM game_purchases),
k AS (SELECT * FROM p WHERE player_id IN (SELECT player_id FROM gamers)),
s AS (SELECT player_id, count(*) FILTER (WHERE amount > 0) AS paid,
             sum(amount) FILTER (WHERE amount > 0) AS spent,
             count(*) FILTER (WHERE amount = 0) AS free
      FROM k GROUP BY player_id), g AS (SELECT *, CASE WHEN birth_date IS NULL THEN NULL ELSE
  (SELECT CASE WHEN a < 18 THEN '<18' WHEN a < 25 THEN '18-24' WHEN a < 35 THEN '25-34'
               WHEN a < 45 THEN '35-44' ELSE '45+' END
   FROM (SELECT 2025 - year(birth_date) - CASE WHEN month(birth_date) > 1 OR day(birth_date) > 1 THEN 1 ELSE 0 END AS a)) END AS age_band FROM gamers)
SELECT server, gender, age_band, count(*) AS players, count(*) FILTER (WHERE payer = 1) AS payers,
       count(*) FILTER (WHERE payer = 1) / count(*) AS payer_share,
       count(*) FILTER (WHERE paid > 0) AS buyers,
       coalesce(sum(spent), 0) / nullif(count(*) FILTER (WHERE paid > 0), 0) AS spend_per_buyer
FROM g LEFT JOIN s USING (player_id) GROUP BY server, gender, age_band
