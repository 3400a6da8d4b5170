SELECT order_id, status, status_ms, COUNT(*) AS copies FROM shipment_events s
WHERE NOT EXISTS (SELECT 1 FROM order_events o WHERE o.order_id = s.order_id)
GROUP BY order_id, status, status_ms
