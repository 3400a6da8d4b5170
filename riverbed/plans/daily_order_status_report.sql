WITH e AS (SELECT order_id, status_ms, MAX(upper(regexp_replace(status, '^\s+|\s+$', '', 'g'))) AS status FROM shipment_events
           WHERE regexp_replace(status, '^\s+|\s+$', '', 'g') <> '' GROUP BY order_id, status_ms),
c AS (SELECT * FROM e QUALIFY status IS DISTINCT FROM LAG(status) OVER (PARTITION BY order_id ORDER BY status_ms)),
h AS (SELECT order_id, ROW_NUMBER() OVER w AS period_no, status, status_ms AS valid_from_ms, LEAD(status_ms) OVER w AS valid_to_ms
      FROM c WINDOW w AS (PARTITION BY order_id ORDER BY status_ms)),
o AS (SELECT DISTINCT ON (order_id) order_id, order_ms, amount FROM order_events ORDER BY order_id, arrival_seq),
d AS (SELECT DISTINCT order_ms // 86400000 * 86400000 AS day FROM order_events)
SELECT day AS day_start_ms, status, COUNT(*) AS orders, COALESCE(SUM(amount), 0.0) AS amount, MIN(order_ms) AS oldest_order_ms
FROM d JOIN o ON order_ms < day + 86400000
LEFT JOIN h ON h.order_id = o.order_id AND valid_from_ms < day + 86400000 AND (valid_to_ms IS NULL OR valid_to_ms >= day + 86400000)
GROUP BY day, status
