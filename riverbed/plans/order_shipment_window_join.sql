SELECT o.order_id, o.arrival_seq, s.status, s.status_ms, (o.order_ms // 3600000) * 3600000 AS window_start_ms
FROM (SELECT DISTINCT order_id, order_ms, arrival_seq FROM order_events) o
JOIN (SELECT DISTINCT order_id, status, status_ms FROM shipment_events) s
  ON o.order_id = s.order_id AND o.order_ms // 3600000 = s.status_ms // 3600000
