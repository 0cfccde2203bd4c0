-- Payers and item spending per character class.
WITH p AS (SELECT DISTINCT * FROM game_purchases),
k AS (SELECT * FROM p WHERE player_id IN (SELECT player_id FROM gamers)),
s AS (SELECT player_id, count(*) FILTER (WHERE amount > 0) AS paid,
             sum(amount) FILTER (WHERE amount > 0) AS spent,
             count(*) FILTER (WHERE amount = 0) AS free
      FROM k GROUP BY player_id), g AS (SELECT * FROM gamers)
SELECT class_name, count(*) AS players, count(*) FILTER (WHERE payer = 1) AS payers,
       count(*) FILTER (WHERE payer = 1) / count(*) AS payer_share,
       count(*) FILTER (WHERE paid > 0) AS buyers,
       coalesce(sum(spent), 0) / count(*) AS spend_per_player,
       coalesce(sum(spent), 0) / nullif(count(*) FILTER (WHERE paid > 0), 0) AS spend_per_buyer
FROM g LEFT JOIN s USING (player_id) GROUP BY class_name
