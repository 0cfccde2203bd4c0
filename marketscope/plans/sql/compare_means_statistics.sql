-- Welch's t statistic of pages per session per test (p-values checked separately).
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
a AS (SELECT test_name, count(*) FILTER (WHERE test_group = 'A') AS n_a, count(*) FILTER (WHERE test_group = 'B') AS n_b,
             avg(pages_per_session) FILTER (WHERE test_group = 'A') AS mean_a,
             avg(pages_per_session) FILTER (WHERE test_group = 'B') AS mean_b,
             var_samp(pages_per_session) FILTER (WHERE test_group = 'A') / count(*) FILTER (WHERE test_group = 'A') AS va,
             var_samp(pages_per_session) FILTER (WHERE test_group = 'B') / count(*) FILTER (WHERE test_group = 'B') AS vb
      FROM u WHERE sessions > 0 GROUP BY test_name)
SELECT test_name, n_a, n_b, mean_a, mean_b, mean_b - mean_a AS diff,
       CASE WHEN n_a >= 2 AND n_b >= 2 THEN (mean_b - mean_a) / nullif(sqrt(va + vb), 0) END AS t,
       CASE WHEN n_a >= 2 AND n_b >= 2 THEN power(va + vb, 2) / nullif(va * va / (n_a - 1) + vb * vb / (n_b - 1), 0) END AS dof
FROM a
