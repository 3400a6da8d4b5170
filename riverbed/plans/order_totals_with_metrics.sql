SELECT customer_id, arrival_seq,
       COALESCE(SUM(amount) OVER (PARTITION BY customer_id ORDER BY arrival_seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS running_total
FROM (SELECT DISTINCT * FROM order_events)
