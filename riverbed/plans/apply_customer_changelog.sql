SELECT customer_id, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total
FROM (SELECT DISTINCT * FROM order_events)
GROUP BY customer_id HAVING SUM(amount) IS NOT NULL
