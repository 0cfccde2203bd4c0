-- Clean enrolment: one arm per user and test.
WITH o AS (SELECT user_id, count(DISTINCT test_name) AS nt FROM ab_members GROUP BY user_id)
SELECT user_id, test_name, min(test_group) AS test_group, min(assigned_at) AS assigned_at, any_value(nt) > 1 AS in_other_test
FROM ab_members JOIN o USING (user_id)
GROUP BY user_id, test_name HAVING count(DISTINCT test_group) = 1
