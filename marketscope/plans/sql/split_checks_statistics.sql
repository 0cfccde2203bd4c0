-- Both-arm users, clean arm sizes and sample-ratio chi-square per test (p-values checked separately).
WITH g AS (SELECT user_id, test_name, count(DISTINCT test_group) AS k, min(test_group) AS grp
           FROM ab_members GROUP BY ALL),
o AS (SELECT user_id, count(DISTINCT test_name) AS nt FROM ab_members GROUP BY user_id),
t AS (SELECT test_name, count(*) FILTER (WHERE k > 1) AS both_arms,
             count(*) FILTER (WHERE k = 1 AND grp = 'A') AS n_a, count(*) FILTER (WHERE k = 1 AND grp = 'B') AS n_b,
             count(*) FILTER (WHERE k = 1 AND nt > 1) AS in_other_test
      FROM g JOIN o USING (user_id) GROUP BY test_name)
SELECT test_name, both_arms, n_a, n_b,
       (power(n_a - (n_a + n_b) / 2, 2) + power(n_b - (n_a + n_b) / 2, 2)) / nullif((n_a + n_b) / 2, 0) AS chi2,
       in_other_test
FROM t
