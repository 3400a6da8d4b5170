SELECT order_id, arrival_seq, ROUND(amount * 0.08, 2) AS tax, CAST(FLOOR(amount) AS BIGINT) AS floored
FROM (SELECT DISTINCT * FROM order_events) WHERE amount IS NOT NULL
