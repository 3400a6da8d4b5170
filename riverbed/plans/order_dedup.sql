SELECT DISTINCT ON (order_id) order_id, customer_id, amount, order_ms, arrival_seq
FROM order_events ORDER BY order_id, arrival_seq
