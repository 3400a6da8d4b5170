WITH e AS (SELECT DISTINCT * FROM order_events),
p AS (SELECT *, LAG(order_ms) OVER (PARTITION BY customer_id ORDER BY order_ms, arrival_seq) AS prev_ms FROM e),
s AS (SELECT *, SUM(CASE WHEN prev_ms IS NULL OR order_ms - prev_ms > 3600000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id ORDER BY order_ms, arrival_seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment_no FROM p)
SELECT customer_id, arrival_seq, segment_no,
       COALESCE(SUM(amount) OVER (PARTITION BY customer_id, segment_no ORDER BY order_ms, arrival_seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS running_total
FROM s
