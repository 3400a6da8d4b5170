WITH o AS (SELECT DISTINCT ON (order_id) order_id, customer_id, order_ms, order_ms + 18000000 AS deadline_ms
           FROM order_events ORDER BY order_id, arrival_seq),
s AS (SELECT order_id, MIN(status_ms) AS first_status_ms FROM shipment_events GROUP BY order_id)
SELECT o.*, first_status_ms FROM o LEFT JOIN s USING (order_id)
WHERE deadline_ms <= (SELECT MAX(order_ms) FROM order_events) AND deadline_ms <= (SELECT MAX(status_ms) FROM shipment_events)
  AND (first_status_ms IS NULL OR first_status_ms > deadline_ms)
