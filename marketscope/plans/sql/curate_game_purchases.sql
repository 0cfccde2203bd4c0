-- Distinct purchases of known players with paid flag and arrival delay.
SELECT DISTINCT transaction_id, player_id, purchased_at, item_code, amount, amount > 0 AS paid,
       CAST(floor((epoch_us(received_at) - epoch_us(purchased_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM game_purchases WHERE player_id IN (SELECT player_id FROM gamers)
