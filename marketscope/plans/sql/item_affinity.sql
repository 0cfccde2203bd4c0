-- Pairs of items bought by the same players, against chance.
WITH b AS (SELECT DISTINCT player_id, item_code FROM game_purchases WHERE amount > 0),
n AS (SELECT item_code, count(*) AS buyers FROM b GROUP BY ALL),
p AS (SELECT x.item_code AS item_a, y.item_code AS item_b, count(*) AS buyers_both
      FROM b x JOIN b y ON x.player_id = y.player_id AND x.item_code < y.item_code GROUP BY ALL HAVING count(*) >= 5)
SELECT item_a, item_b, a.buyers AS buyers_a, c.buyers AS buyers_b, buyers_both, buyers_both / a.buyers AS share_a_to_b,
       buyers_both / c.buyers AS share_b_to_a,
       buyers_both * (SELECT count(DISTINCT player_id) FROM b) / (a.buyers * c.buyers) AS lift
FROM p JOIN n a ON a.item_code = item_a JOIN n c ON c.item_code = item_b
