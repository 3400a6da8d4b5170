WITH e AS (SELECT DISTINCT *, (order_ms // 3600000) * 3600000 AS window_start_ms FROM order_events),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, window_start_ms ORDER BY arrival_seq) AS rn FROM e)
SELECT customer_id, window_start_ms, (rn - 1) // 2 + 1 AS batch_no, COUNT(*) AS n_orders,
       COALESCE(SUM(amount), 0.0) AS total, MIN(arrival_seq) AS first_seq, MAX(arrival_seq) AS last_seq
FROM n GROUP BY customer_id, window_start_ms, (rn - 1) // 2 + 1
