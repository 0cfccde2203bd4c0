-- Paid sales, buyers and revenue per item.
WITH p AS (SELECT DISTINCT * FROM game_purchases WHERE amount > 0)
SELECT item_code, count(*) AS sales, count(*) / (SELECT count(*) FROM p) AS sales_share,
       count(DISTINCT player_id) AS buyers,
       count(DISTINCT player_id) / (SELECT count(DISTINCT player_id) FROM p) AS buyer_share,
       sum(amount) AS revenue
FROM p GROUP BY item_code
