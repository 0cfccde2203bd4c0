-- Days from test start until new users fill both arms, per region.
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
),
arr AS (SELECT region, first_date AS d, count(*) AS n FROM f
        WHERE first_date BETWEEN DATE '2025-10-20' AND DATE '2025-11-30' GROUP BY ALL),
days AS (SELECT region, CAST(g AS DATE) AS d FROM need,
         generate_series(TIMESTAMP '2025-10-20', TIMESTAMP '2025-11-30', INTERVAL 1 DAY) t(g)),
cum AS (SELECT days.region, days.d, sum(coalesce(arr.n, 0)) OVER (PARTITION BY days.region ORDER BY days.d) AS c
        FROM days LEFT JOIN arr ON arr.region IS NOT DISTINCT FROM days.region AND arr.d = days.d)
SELECT need.region, n_prop, CAST(coalesce(max(c), 0) AS BIGINT) AS arrivals_total,
       CAST(min(date_diff('day', DATE '2025-10-20', cum.d) + 1) FILTER (WHERE c >= 2 * n_prop) AS INTEGER) AS days_needed
FROM need LEFT JOIN cum ON need.region IS NOT DISTINCT FROM cum.region
GROUP BY need.region, n_prop
