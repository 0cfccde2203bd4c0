-- Reproducible 50/50 split of every user by a salted MD5 hash.
WITH u AS (SELECT DISTINCT user_id FROM app_sessions),
h AS (SELECT user_id, CAST(('0x' || substr(md5('recsys_new_algo:' || user_id), 1, 8)) AS UBIGINT) / 4294967296 AS u FROM u)
SELECT user_id, u, CASE WHEN u < 0.5 THEN 'A' ELSE 'B' END AS arm FROM h
