-- Day-1, 7 and 14 retention by install week.
WITH i AS (SELECT user_id, min(install_date) AS inst FROM app_sessions GROUP BY user_id),
d AS (SELECT DISTINCT user_id, session_date FROM app_sessions),
r AS (SELECT i.user_id, CAST(date_trunc('week', inst) AS DATE) AS cohort,
             bool_or(session_date - inst = 1) AS d1, bool_or(session_date - inst = 7) AS d7,
             bool_or(session_date - inst = 14) AS d14
      FROM i JOIN d USING (user_id) GROUP BY ALL)
SELECT cohort, count(*) AS users, count(*) FILTER (WHERE d1) / count(*) AS ret_d1,
       count(*) FILTER (WHERE d7) / count(*) AS ret_d7, count(*) FILTER (WHERE d14) / count(*) AS ret_d14
FROM r GROUP BY cohort
