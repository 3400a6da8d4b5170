WITH e AS (SELECT DISTINCT 'sensor_readings' AS feed, arrival_seq AS seq, reading_ms AS ms FROM sensor_readings
  UNION ALL SELECT DISTINCT 'order_events', arrival_seq, order_ms FROM order_events
  UNION ALL SELECT DISTINCT 'page_clicks', arrival_seq, click_ms FROM page_clicks
  UNION ALL SELECT DISTINCT 'trade_ticks', arrival_seq, trade_ms FROM trade_ticks
  UNION ALL SELECT DISTINCT 'login_events', arrival_seq, login_ms FROM login_events),
r AS (SELECT 'sensor_readings' AS feed, 2000 AS delay, poll_no, sensor_from AS lo, sensor_to AS hi FROM feed_polls
  UNION ALL SELECT 'order_events', 1000, poll_no, order_from, order_to FROM feed_polls
  UNION ALL SELECT 'page_clicks', 1000, poll_no, click_from, click_to FROM feed_polls
  UNION ALL SELECT 'trade_ticks', 1000, poll_no, trade_from, trade_to FROM feed_polls
  UNION ALL SELECT 'login_events', 1000, poll_no, login_from, login_to FROM feed_polls),
p AS (SELECT e.feed, seq, ms, MIN(poll_no) AS poll_no FROM e JOIN r ON e.feed = r.feed AND seq BETWEEN lo AND hi
      GROUP BY e.feed, seq, ms),
n AS (SELECT feed, poll_no, MAX(ms) AS ms FROM p GROUP BY feed, poll_no),
w AS (SELECT r.poll_no, MAX(ms) OVER (PARTITION BY r.feed ORDER BY r.poll_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - delay AS wm
      FROM r LEFT JOIN n ON r.feed = n.feed AND r.poll_no = n.poll_no),
c AS (SELECT poll_no, CASE WHEN COUNT(wm) = 5 THEN MIN(wm) END AS wm FROM w GROUP BY poll_no),
j AS (SELECT feed, ms // 3600000 * 3600000 AS start, COALESCE(ms // 3600000 * 3600000 + 3600000 <= wm, FALSE) AS late FROM p JOIN c USING (poll_no)),
a AS (SELECT start AS window_start_ms,
             COUNT(*) FILTER (feed = 'sensor_readings' AND NOT late) AS readings, COUNT(*) FILTER (feed = 'order_events' AND NOT late) AS orders,
             COUNT(*) FILTER (feed = 'page_clicks' AND NOT late) AS clicks, COUNT(*) FILTER (feed = 'trade_ticks' AND NOT late) AS trades,
             COUNT(*) FILTER (feed = 'login_events' AND NOT late) AS logins, COUNT(*) FILTER (late) AS late_events
      FROM j GROUP BY start)
SELECT a.*, (SELECT MIN(poll_no) FROM c WHERE wm >= window_start_ms + 3600000) AS closed_poll FROM a
