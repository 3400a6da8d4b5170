WITH n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY arrival_seq) AS rn
           FROM (SELECT DISTINCT * FROM order_events))
SELECT customer_id, (rn - 1) // 2 + 1 AS batch_no, MIN(arrival_seq) AS first_seq,
       MAX(arrival_seq) AS last_seq, COALESCE(SUM(amount), 0.0) AS total
FROM n GROUP BY customer_id, (rn - 1) // 2 + 1 HAVING COUNT(*) = 2
