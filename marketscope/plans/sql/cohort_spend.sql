-- Paid item spending per registration month over each player's first 30, 60
-- and 90 days (registration day is day 0), counting only players whose first
-- h days lie within the data, which ends on the newest purchase's date.
WITH p AS (SELECT DISTINCT * FROM game_purchases),
ends AS (SELECT CAST(max(purchased_at) AS DATE) AS d_end FROM p),
g AS (SELECT player_id, CAST(registered_at AS DATE) AS reg FROM gamers),
per_player AS (
  SELECT g.player_id, g.reg,
         sum(p.amount) FILTER (WHERE CAST(p.purchased_at AS DATE) - g.reg BETWEEN 0 AND 29) AS s30,
         sum(p.amount) FILTER (WHERE CAST(p.purchased_at AS DATE) - g.reg BETWEEN 0 AND 59) AS s60,
         sum(p.amount) FILTER (WHERE CAST(p.purchased_at AS DATE) - g.reg BETWEEN 0 AND 89) AS s90
  FROM g LEFT JOIN p ON p.player_id = g.player_id AND p.amount > 0
  GROUP BY g.player_id, g.reg),
flags AS (
  SELECT per_player.*, date_trunc('month', reg)::DATE AS cohort_month,
         reg + 29 <= d_end AS o30, reg + 59 <= d_end AS o60, reg + 89 <= d_end AS o90
  FROM per_player, ends)
SELECT cohort_month, count(*) AS players,
       count(*) FILTER (WHERE o30) AS players_30d,
       count(*) FILTER (WHERE o30 AND s30 > 0) AS buyers_30d,
       CASE WHEN count(*) FILTER (WHERE o30) > 0 THEN coalesce(sum(s30) FILTER (WHERE o30), 0) END AS spent_30d,
       coalesce(sum(s30) FILTER (WHERE o30), 0) / nullif(count(*) FILTER (WHERE o30), 0) AS spend_per_player_30d,
       count(*) FILTER (WHERE o60) AS players_60d,
       count(*) FILTER (WHERE o60 AND s60 > 0) AS buyers_60d,
       CASE WHEN count(*) FILTER (WHERE o60) > 0 THEN coalesce(sum(s60) FILTER (WHERE o60), 0) END AS spent_60d,
       coalesce(sum(s60) FILTER (WHERE o60), 0) / nullif(count(*) FILTER (WHERE o60), 0) AS spend_per_player_60d,
       count(*) FILTER (WHERE o90) AS players_90d,
       count(*) FILTER (WHERE o90 AND s90 > 0) AS buyers_90d,
       CASE WHEN count(*) FILTER (WHERE o90) > 0 THEN coalesce(sum(s90) FILTER (WHERE o90), 0) END AS spent_90d,
       coalesce(sum(s90) FILTER (WHERE o90), 0) / nullif(count(*) FILTER (WHERE o90), 0) AS spend_per_player_90d
FROM flags GROUP BY cohort_month
