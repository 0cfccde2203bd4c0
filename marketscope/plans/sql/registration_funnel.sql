-- New users per install week and region of the first session, and how many
-- register within their first 1, 3 and 7 days (install day is day 0), counting
-- for each horizon only users whose first days lie within the data.
WITH s AS (SELECT * FROM app_sessions
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) = 1),
ends AS (SELECT max(session_date) AS d_end FROM s),
inst AS (SELECT user_id, min(install_date) AS install FROM s GROUP BY user_id),
f AS (SELECT user_id, region FROM s
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY session_start_ts, session_id) = 1),
su AS (SELECT s.user_id, min(s.session_date - inst.install) FILTER (WHERE s.session_date >= inst.install) AS signup
       FROM s JOIN inst USING (user_id) WHERE s.registration_flag = 1 GROUP BY s.user_id),
u AS (SELECT inst.user_id, inst.install, f.region, su.signup, d_end
      FROM inst JOIN f USING (user_id) LEFT JOIN su USING (user_id), ends)
SELECT CAST(date_trunc('week', install) AS DATE) AS install_week, region, count(*) AS users,
       count(*) FILTER (WHERE install + 0 <= d_end) AS users_1d,
       count(*) FILTER (WHERE install + 0 <= d_end AND signup < 1) AS registered_1d,
       (count(*) FILTER (WHERE install + 0 <= d_end AND signup < 1))
         / nullif(count(*) FILTER (WHERE install + 0 <= d_end), 0) AS registration_rate_1d,
       count(*) FILTER (WHERE install + 2 <= d_end) AS users_3d,
       count(*) FILTER (WHERE install + 2 <= d_end AND signup < 3) AS registered_3d,
       (count(*) FILTER (WHERE install + 2 <= d_end AND signup < 3))
         / nullif(count(*) FILTER (WHERE install + 2 <= d_end), 0) AS registration_rate_3d,
       count(*) FILTER (WHERE install + 6 <= d_end) AS users_7d,
       count(*) FILTER (WHERE install + 6 <= d_end AND signup < 7) AS registered_7d,
       (count(*) FILTER (WHERE install + 6 <= d_end AND signup < 7))
         / nullif(count(*) FILTER (WHERE install + 6 <= d_end), 0) AS registration_rate_7d
FROM u GROUP BY ALL
