-- Active and new users, sessions and pages per session by day and region.
WITH s AS (SELECT * FROM app_sessions
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) = 1),
f AS (SELECT user_id, region, device, session_date AS first_date FROM s
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY session_start_ts, session_id) = 1), fd AS (SELECT user_id, min(session_date) AS fd FROM s GROUP BY user_id)
SELECT session_date, region, count(DISTINCT user_id) AS dau,
       count(DISTINCT user_id) FILTER (WHERE fd = session_date) AS new_users, count(*) AS sessions,
       sum(page_counter) / count(*) AS pages_per_session
FROM s JOIN fd USING (user_id) GROUP BY session_date, region
