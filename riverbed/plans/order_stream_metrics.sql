WITH e AS (SELECT DISTINCT arrival_seq, customer_id, amount FROM order_events),
reads AS (SELECT poll_no, arrival_seq, customer_id, amount FROM feed_polls JOIN e ON arrival_seq BETWEEN order_from AND order_to),
p AS (SELECT arrival_seq, customer_id, amount, MIN(poll_no) AS poll_no FROM reads GROUP BY ALL),
t AS (SELECT *, COALESCE(SUM(CAST(amount AS DECIMAL(18, 2))) OVER w, 0) AS total, ROW_NUMBER() OVER w AS nth
      FROM p WINDOW w AS (PARTITION BY customer_id ORDER BY poll_no, arrival_seq ROWS UNBOUNDED PRECEDING)),
b AS (SELECT poll_no, COUNT(*) AS n, COUNT(*) FILTER (nth = 1) AS fresh, CAST(TRUNC(arg_max(total, arrival_seq)) AS BIGINT) AS last FROM t GROUP BY poll_no),
d AS (SELECT poll_no, COUNT(*) AS n_read FROM reads GROUP BY poll_no)
SELECT f.poll_no, COALESCE(n, 0) AS batch_events, COALESCE(n_read, 0) - COALESCE(n, 0) AS repeated_events,
       CAST(COALESCE(SUM(n) OVER w, 0) AS BIGINT) AS events, CAST(COALESCE(SUM(fresh) OVER w, 0) AS BIGINT) AS customers,
       LAST_VALUE(last IGNORE NULLS) OVER w AS running_total
FROM feed_polls f LEFT JOIN b USING (poll_no) LEFT JOIN d USING (poll_no) WINDOW w AS (ORDER BY f.poll_no ROWS UNBOUNDED PRECEDING)
