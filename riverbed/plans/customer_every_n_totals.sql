WITH n AS (SELECT customer_id, arrival_seq,
                  ROW_NUMBER() OVER w AS event_no,
                  COALESCE(SUM(amount) OVER w, 0.0) AS running_total
           FROM (SELECT DISTINCT * FROM order_events)
           WINDOW w AS (PARTITION BY customer_id ORDER BY arrival_seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT customer_id, event_no, arrival_seq, running_total FROM n WHERE event_no % 2 = 0
