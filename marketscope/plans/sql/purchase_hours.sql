-- Paid purchases, buyers and spend per weekday (1 = Monday) and hour of purchase.
WITH p AS (SELECT DISTINCT * FROM game_purchases WHERE amount > 0)
SELECT CAST(isodow(purchased_at) AS INTEGER) AS weekday, CAST(hour(purchased_at) AS INTEGER) AS hour,
       count(*) AS purchases, count(DISTINCT player_id) AS buyers, sum(amount) AS spent,
       count(*) / (SELECT count(*) FROM p) AS purchase_share
FROM p GROUP BY ALL
