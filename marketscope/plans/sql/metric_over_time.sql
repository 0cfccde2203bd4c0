-- Daily and cumulative pages per session per test arm.
WITH s AS (SELECT * FROM app_sessions
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) = 1),
f AS (SELECT user_id, region, device, session_date AS first_date FROM s
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY session_start_ts, session_id) = 1), m AS (SELECT user_id, test_name, min(test_group) AS test_group, min(assigned_at) AS assigned_at,
             CAST(min(assigned_at) AS DATE) AS assigned_on
      FROM ab_members GROUP BY user_id, test_name HAVING count(DISTINCT test_group) = 1),
d AS (SELECT m.test_name, m.test_group, s.session_date, count(*) AS n, sum(page_counter) AS p
      FROM m JOIN s ON s.user_id = m.user_id
       AND s.session_date BETWEEN greatest(m.assigned_on, DATE '2025-10-20') AND DATE '2025-11-30'
      GROUP BY ALL),
sp AS (SELECT DISTINCT test_name, test_group, CAST(g AS DATE) AS session_date FROM m,
       generate_series(TIMESTAMP '2025-10-20', TIMESTAMP '2025-11-30', INTERVAL 1 DAY) t(g)),
j AS (SELECT sp.*, coalesce(d.n, 0) AS sessions, CAST(coalesce(d.p, 0) AS BIGINT) AS pages
      FROM sp LEFT JOIN d USING (test_name, test_group, session_date))
SELECT *, pages / nullif(sessions, 0) AS daily_pps,
       sum(sessions) OVER w AS cum_sessions, CAST(sum(pages) OVER w AS BIGINT) AS cum_pages,
       sum(pages) OVER w / nullif(sum(sessions) OVER w, 0) AS cum_pps
FROM j WINDOW w AS (PARTITION BY test_name, test_group ORDER BY session_date)
