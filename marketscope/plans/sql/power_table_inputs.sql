-- Per region and lift: users per arm and baseline (power is checked separately).
WITH s AS (SELECT * FROM app_sessions
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) = 1),
f AS (SELECT user_id, region, device, session_date AS first_date FROM s
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY session_start_ts, session_id) = 1), h AS (SELECT user_id, bool_or(page_counter >= 4) AS e, sum(page_counter) / count(*) AS pps
      FROM s WHERE session_date BETWEEN DATE '2025-08-11' AND DATE '2025-10-19' GROUP BY user_id),
r AS (SELECT region, count(*) AS users, count(*) FILTER (WHERE e) / count(*) AS p0, stddev_samp(pps) AS sd_pps
      FROM h JOIN f USING (user_id) GROUP BY region),
need AS (
  SELECT region, users, p0, sd_pps,
    CAST(ceil(power(1.959963984540054 * sqrt(2 * (p0 + 0.015) * (1 - (p0 + 0.015)))
                    + 0.8416212335729143 * sqrt(p0 * (1 - p0) + (p0 + 0.03) * (1 - (p0 + 0.03))), 2) / (0.03 * 0.03)) AS BIGINT) AS n_prop,
    CAST(ceil(2 * sd_pps * sd_pps * power(1.959963984540054 + 0.8416212335729143, 2) / (0.25 * 0.25)) AS BIGINT) AS n_mean
  FROM r
)
SELECT region, effect, CAST(floor(users / 2) AS BIGINT) AS n_per_arm, p0
FROM need, (VALUES (0.01), (0.02), (0.03), (0.05)) v(effect)
