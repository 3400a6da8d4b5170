SELECT order_id, arrival_seq, 1000 + (DENSE_RANK() OVER (ORDER BY arrival_seq) - 1) * 1000 AS assigned_ms
FROM (SELECT DISTINCT order_id, arrival_seq FROM order_events)
