WITH e AS (SELECT DISTINCT 'sensor_readings' AS feed, arrival_seq AS position FROM sensor_readings
  UNION ALL SELECT DISTINCT 'order_events', arrival_seq FROM order_events
  UNION ALL SELECT DISTINCT 'page_clicks', arrival_seq FROM page_clicks
  UNION ALL SELECT DISTINCT 'trade_ticks', arrival_seq FROM trade_ticks
  UNION ALL SELECT DISTINCT 'login_events', arrival_seq FROM login_events
  UNION ALL SELECT DISTINCT 'discount_rules', rule_seq FROM discount_rules),
r AS (SELECT 'sensor_readings' AS feed, poll_no, sensor_from AS lo, sensor_to AS hi FROM feed_polls
  UNION ALL SELECT 'order_events', poll_no, order_from, order_to FROM feed_polls
  UNION ALL SELECT 'page_clicks', poll_no, click_from, click_to FROM feed_polls
  UNION ALL SELECT 'trade_ticks', poll_no, trade_from, trade_to FROM feed_polls
  UNION ALL SELECT 'login_events', poll_no, login_from, login_to FROM feed_polls
  UNION ALL SELECT 'discount_rules', poll_no, rule_from, rule_to FROM feed_polls)
SELECT e.feed, position, COUNT(poll_no) AS times_read, MIN(poll_no) AS first_poll, MAX(poll_no) AS last_poll
FROM e LEFT JOIN r ON e.feed = r.feed AND position BETWEEN lo AND hi
GROUP BY e.feed, position HAVING COUNT(poll_no) <> 1
