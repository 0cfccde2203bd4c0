-- Engagement per arm, lift, z and interval per test and device, with the number of
-- device segments per test that allow a test (p-values checked separately).
WITH s AS (SELECT * FROM app_sessions
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) = 1),
f AS (SELECT user_id, region, device, session_date AS first_date FROM s
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY session_start_ts, session_id) = 1), m AS (SELECT user_id, test_name, min(test_group) AS test_group, min(assigned_at) AS assigned_at,
             CAST(min(assigned_at) AS DATE) AS assigned_on
      FROM ab_members GROUP BY user_id, test_name HAVING count(DISTINCT test_group) = 1), t AS (
  SELECT m.test_name, m.user_id, count(*) AS n, sum(page_counter) AS p, bool_or(page_counter >= 4) AS e,
         bool_or(registration_flag = 1) AS r
  FROM m JOIN s ON s.user_id = m.user_id AND s.session_date BETWEEN m.assigned_on AND DATE '2025-11-30'
  GROUP BY ALL
), u AS (
  SELECT m.test_name, m.user_id, m.test_group, m.assigned_on, f.region, f.device,
         coalesce(t.n, 0) AS sessions, CAST(coalesce(t.p, 0) AS BIGINT) AS pages,
         t.p / t.n AS pages_per_session, coalesce(t.e, false) AS engaged, coalesce(t.r, false) AS registered
  FROM m LEFT JOIN t USING (test_name, user_id) LEFT JOIN f USING (user_id)
),
a AS (SELECT test_name, device, count(*) FILTER (WHERE test_group = 'A') AS n_a, count(*) FILTER (WHERE test_group = 'B') AS n_b,
             avg(engaged::INT) FILTER (WHERE test_group = 'A') AS p_a, avg(engaged::INT) FILTER (WHERE test_group = 'B') AS p_b
      FROM u GROUP BY test_name, device),
b AS (SELECT *, p_b - p_a AS lift_abs, (p_a * n_a + p_b * n_b) / (n_a + n_b) AS pp,
             sqrt(p_a * (1 - p_a) / n_a + p_b * (1 - p_b) / n_b) AS se FROM a)
SELECT test_name, device, n_a, n_b, p_a, p_b, lift_abs, lift_abs / nullif(p_a, 0) AS lift_rel,
       lift_abs / nullif(sqrt(pp * (1 - pp) * (1 / n_a + 1 / n_b)), 0) AS z,
       lift_abs - 1.959963984540054 * se AS ci_low, lift_abs + 1.959963984540054 * se AS ci_high,
       count(nullif(pp * (1 - pp), 0)) OVER (PARTITION BY test_name) AS segments
FROM b
