-- Buying activity per race and payer flag.
WITH p AS (SELECT DISTINCT * FROM game_purchases),
k AS (SELECT * FROM p WHERE player_id IN (SELECT player_id FROM gamers)),
s AS (SELECT player_id, count(*) FILTER (WHERE amount > 0) AS paid,
             sum(amount) FILTER (WHERE amount > 0) AS spent,
             count(*) FILTER (WHERE amount = 0) AS free
      FROM k GROUP BY player_id),
grp AS (
  SELECT race_name, payer, count(*) AS players, count(*) FILTER (WHERE paid > 0) AS buyers,
         coalesce(sum(paid), 0) AS np, coalesce(sum(free), 0) AS nf, sum(spent) AS spent
  FROM gamers LEFT JOIN s USING (player_id) GROUP BY ALL
), amt AS (
  SELECT race_name, payer, avg(amount) AS mean_amount, quantile_cont(amount, 0.5) AS median_amount
  FROM k JOIN gamers USING (player_id) WHERE amount > 0 GROUP BY ALL
)
SELECT g.race_name, g.payer, players, buyers / players AS buyer_share, np / nullif(buyers, 0) AS purchases_per_buyer,
       spent / nullif(buyers, 0) AS spend_per_buyer, mean_amount, median_amount, nf / nullif(np + nf, 0) AS free_share
FROM grp g LEFT JOIN amt a ON g.race_name IS NOT DISTINCT FROM a.race_name AND g.payer IS NOT DISTINCT FROM a.payer
