-- Chi-square statistic and Cramér's V of player attributes against paying (p-values are checked separately).
WITH l AS (
  SELECT 'race_name' AS attribute, race_name AS value, payer FROM gamers WHERE race_name IS NOT NULL
  UNION ALL SELECT 'class_name', class_name, payer FROM gamers WHERE class_name IS NOT NULL
  UNION ALL SELECT 'gender', gender, payer FROM gamers WHERE gender IS NOT NULL
  UNION ALL SELECT 'server', server, payer FROM gamers WHERE server IS NOT NULL
), c AS (SELECT attribute, value, payer, count(*) AS o FROM l GROUP BY ALL),
m AS (SELECT *, sum(o) OVER (PARTITION BY attribute, value) AS r,
             sum(o) OVER (PARTITION BY attribute, payer) AS k, sum(o) OVER (PARTITION BY attribute) AS n FROM c),
a AS (SELECT attribute, any_value(n) AS n, CAST(count(DISTINCT value) AS INTEGER) AS levels,
             any_value(n) * (sum(o * o / (r * k)) - 1) AS chi2 FROM m GROUP BY attribute)
SELECT attribute, n, levels, chi2, CAST(levels - 1 AS INTEGER) AS dof,
       CASE WHEN levels > 1 THEN sqrt(chi2 / (n * least(levels - 1, 1))) END AS cramers_v
FROM a
