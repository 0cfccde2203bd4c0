-- Share of spend made by the top 1%, 10% and 20% of buyers.
WITH p AS (SELECT DISTINCT * FROM game_purchases WHERE amount > 0),
s AS (SELECT player_id, sum(amount) AS spend FROM p GROUP BY player_id),
r AS (SELECT spend, row_number() OVER (ORDER BY spend DESC, player_id) AS pos, count(*) OVER () AS n FROM s),
t AS (SELECT * FROM (VALUES (0.01), (0.1), (0.2)) v(top_share))
SELECT top_share, CAST(ceil(top_share * any_value(n)) AS BIGINT) AS buyers_in_top,
       sum(spend) FILTER (WHERE pos <= ceil(top_share * n)) / sum(spend) AS spend_share
FROM t, r GROUP BY top_share
