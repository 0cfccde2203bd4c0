-- Rows, distinct rows, distinct keys and exact repeats per raw table.
SELECT 'flat_ads' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM flat_ads)) AS distinct_rows,
       count(DISTINCT ad_id) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flat_ads)) AS exact_repeats
FROM flat_ads
UNION ALL
SELECT 'company_rounds' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM company_rounds)) AS distinct_rows,
       count(DISTINCT funding_round_id) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM company_rounds)) AS exact_repeats
FROM company_rounds
UNION ALL
SELECT 'game_purchases' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM game_purchases)) AS distinct_rows,
       count(DISTINCT transaction_id) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM game_purchases)) AS exact_repeats
FROM game_purchases
UNION ALL
SELECT 'app_sessions' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM app_sessions)) AS distinct_rows,
       count(DISTINCT session_id) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_sessions)) AS exact_repeats
FROM app_sessions
UNION ALL
SELECT 'ab_members' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ab_members)) AS distinct_rows,
       count(DISTINCT user_id) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ab_members)) AS exact_repeats
FROM ab_members
