-- The 10 accounts with most sessions.
WITH d AS (SELECT DISTINCT user_id, session_id, session_date FROM app_sessions),
u AS (SELECT user_id, count(DISTINCT session_id) AS sessions, count(DISTINCT session_date) AS active_days FROM d GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, user_id) AS INTEGER) AS position, user_id, sessions, active_days,
       sessions / (SELECT count(DISTINCT session_id) FROM app_sessions) AS share
FROM u ORDER BY sessions DESC, user_id LIMIT 10
