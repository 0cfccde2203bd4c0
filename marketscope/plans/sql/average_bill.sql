-- Known average bills per category and their ratio to the city median.
WITH v AS (
  SELECT *,
    CASE WHEN starts_with(avg_bill, 'Средний счёт:') THEN
      CASE WHEN regexp_matches(avg_bill, ':\s*от\s*\d') THEN n1
           WHEN n2 IS NOT NULL THEN (n1 + n2) / 2 ELSE n1 END END AS bill,
    CASE WHEN starts_with(avg_bill, 'Цена чашки капучино:') THEN
      CASE WHEN n2 IS NOT NULL THEN (n1 + n2) / 2 ELSE n1 END END AS cup
  FROM (SELECT *,
          CAST(nullif(regexp_extract(avg_bill, '(\d+)', 1), '') AS DOUBLE) AS n1,
          CAST(nullif(regexp_extract(avg_bill, '\d+\s*[-–]\s*(\d+)', 1), '') AS DOUBLE) AS n2
        FROM eateries)
)
SELECT category, count(*) AS venues, count(bill) AS known, avg(bill) AS mean_bill,
       quantile_cont(bill, 0.5) AS median_bill,
       quantile_cont(bill, 0.5) / nullif((SELECT quantile_cont(bill, 0.5) FROM v), 0) AS ratio_to_city
FROM v GROUP BY category
