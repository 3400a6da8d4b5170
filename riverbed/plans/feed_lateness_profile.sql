WITH f AS (
  SELECT 'sensor_readings' AS feed, reading_ms AS t, arrival_seq FROM (SELECT DISTINCT reading_ms, arrival_seq FROM sensor_readings)
  UNION ALL SELECT 'order_events', order_ms, arrival_seq FROM (SELECT DISTINCT order_ms, arrival_seq FROM order_events)
  UNION ALL SELECT 'page_clicks', click_ms, arrival_seq FROM (SELECT DISTINCT click_ms, arrival_seq FROM page_clicks)
  UNION ALL SELECT 'trade_ticks', trade_ms, arrival_seq FROM (SELECT DISTINCT trade_ms, arrival_seq FROM trade_ticks)
  UNION ALL SELECT 'login_events', login_ms, arrival_seq FROM (SELECT DISTINCT login_ms, arrival_seq FROM login_events)),
l AS (SELECT feed, t, MAX(t) OVER (PARTITION BY feed ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t AS lateness FROM f)
SELECT feed, (t // 3600000) * 3600000 AS hour_start_ms, COUNT(*) AS n_rows,
       COUNT(CASE WHEN lateness > 0 THEN 1 END) AS late_rows,
       CAST(COALESCE(MAX(CASE WHEN lateness > 0 THEN lateness END), 0) AS BIGINT) AS max_lateness_ms
FROM l GROUP BY ALL
