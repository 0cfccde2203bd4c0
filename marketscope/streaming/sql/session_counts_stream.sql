-- Hourly sessions and pages per region from on-time deliveries, late rows counted apart.
WITH late AS (
  SELECT region, date_trunc('hour', session_start_ts) AS w, count(*) AS n FROM app_sessions
  WHERE loaded_at > session_start_ts + INTERVAL 3 DAY GROUP BY ALL
), ok AS (
  SELECT * FROM app_sessions WHERE loaded_at <= session_start_ts + INTERVAL 3 DAY
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) = 1
), c AS (
  SELECT region, date_trunc('hour', session_start_ts) AS w, count(*) AS s, sum(page_counter) AS p FROM ok GROUP BY ALL
)
SELECT coalesce(c.region, late.region) AS region, coalesce(c.w, late.w) AS window_start,
       coalesce(s, 0) AS sessions, CAST(coalesce(p, 0) AS BIGINT) AS pages, coalesce(n, 0) AS late
FROM c FULL JOIN late ON c.region IS NOT DISTINCT FROM late.region AND c.w = late.w
