SELECT o.order_id, o.arrival_seq, o.order_ms, s.status, s.status_ms
FROM (SELECT DISTINCT order_id, order_ms, arrival_seq FROM order_events) o
JOIN (SELECT DISTINCT order_id, status, status_ms FROM shipment_events) s
  ON o.order_id = s.order_id AND s.status_ms - o.order_ms BETWEEN -2000 AND 5000
