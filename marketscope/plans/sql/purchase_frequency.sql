-- Paid purchases per buyer, mean days between them and tercile tier.
WITH p AS (SELECT DISTINCT * FROM game_purchases WHERE amount > 0),
b AS (SELECT player_id, count(*) AS purchases,
             CASE WHEN count(*) > 1 THEN (epoch_us(max(purchased_at)) - epoch_us(min(purchased_at))) / 86400000000 / (count(*) - 1) END AS mean_gap_days
      FROM p GROUP BY player_id),
c AS (SELECT quantile_cont(mean_gap_days, 1/3) AS c1, quantile_cont(mean_gap_days, 2/3) AS c2 FROM b)
SELECT player_id, purchases, mean_gap_days,
       CAST(CASE WHEN mean_gap_days IS NULL THEN NULL WHEN mean_gap_days <= c1 THEN 1
                 WHEN mean_gap_days <= c2 THEN 2 ELSE 3 END AS INTEGER) AS tier
FROM b, c
