-- Hourly paid purchases, buyers and spend of on-time purchases, late ones counted apart.
WITH p AS (SELECT DISTINCT * FROM game_purchases),
late AS (SELECT date_trunc('hour', purchased_at) AS w, count(DISTINCT transaction_id) AS n FROM p
         WHERE received_at > purchased_at + INTERVAL 1 DAY GROUP BY ALL),
ok AS (SELECT date_trunc('hour', purchased_at) AS w, count(DISTINCT transaction_id) AS np,
              count(DISTINCT player_id) AS b, sum(amount) AS s FROM p
       WHERE received_at <= purchased_at + INTERVAL 1 DAY AND amount > 0 GROUP BY ALL)
SELECT coalesce(ok.w, late.w) AS window_start, coalesce(np, 0) AS purchases, coalesce(b, 0) AS buyers,
       coalesce(s, 0) AS spent, coalesce(n, 0) AS late
FROM ok FULL JOIN late ON ok.w = late.w
