SELECT DISTINCT order_id, customer_id, amount, order_ms, arrival_seq
FROM order_events WHERE amount > 100
