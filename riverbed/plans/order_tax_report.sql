SELECT order_id, arrival_seq, amount, ROUND(amount * 0.08, 2) AS tax, ROUND(amount * 1.08, 2) AS total
FROM (SELECT DISTINCT * FROM order_events) WHERE amount > 100
