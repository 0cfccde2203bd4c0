-- Paid purchases per calendar day with the late-arriving share.
WITH p AS (SELECT DISTINCT * FROM game_purchases WHERE amount > 0)
SELECT CAST(purchased_at AS DATE) AS purchase_date, count(*) AS purchases, count(DISTINCT player_id) AS buyers,
       sum(amount) AS spent,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(purchased_at) > 86400000000) / count(*) AS late_share
FROM p GROUP BY ALL
