SELECT customer_id, COUNT(*) AS order_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM (SELECT DISTINCT * FROM order_events) GROUP BY customer_id
