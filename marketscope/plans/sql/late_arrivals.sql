-- Rows per table and arrival-delay band.
SELECT * FROM (SELECT 'app_sessions' AS table_name, band, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT CASE WHEN d < 3600000000 THEN '<1h' WHEN d < 86400000000 THEN '1h-1d'
                  WHEN d < 604800000000 THEN '1d-7d' ELSE '>7d' END AS band
      FROM (SELECT epoch_us(loaded_at) - epoch_us(session_start_ts) AS d FROM app_sessions))
GROUP BY band)
UNION ALL
SELECT * FROM (SELECT 'game_purchases' AS table_name, band, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT CASE WHEN d < 3600000000 THEN '<1h' WHEN d < 86400000000 THEN '1h-1d'
                  WHEN d < 604800000000 THEN '1d-7d' ELSE '>7d' END AS band
      FROM (SELECT epoch_us(received_at) - epoch_us(purchased_at) AS d FROM game_purchases))
GROUP BY band)
UNION ALL
SELECT * FROM (SELECT 'flat_ads' AS table_name, band, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT CASE WHEN d < 3600000000 THEN '<1h' WHEN d < 86400000000 THEN '1h-1d'
                  WHEN d < 604800000000 THEN '1d-7d' ELSE '>7d' END AS band
      FROM (SELECT epoch_us(loaded_at) - epoch_us(exported_at) AS d FROM flat_ads))
GROUP BY band)
