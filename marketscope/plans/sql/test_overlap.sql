-- Users in both tests by their group in each.
WITH m AS (SELECT user_id, test_name, min(test_group) AS test_group, min(assigned_at) AS assigned_at,
             CAST(min(assigned_at) AS DATE) AS assigned_on
      FROM ab_members GROUP BY user_id, test_name HAVING count(DISTINCT test_group) = 1)
SELECT a.test_group AS recsys_group, b.test_group AS interface_group, count(*) AS users,
       count(*) / sum(count(*)) OVER () AS share
FROM m a JOIN m b ON a.user_id = b.user_id
WHERE a.test_name = 'recsys_new_algo' AND b.test_name = 'interface_refresh'
GROUP BY ALL
