WITH e AS (SELECT DISTINCT * FROM order_events),
r AS (SELECT customer_id, arrival_seq,
             CAST(SUM(CAST(amount AS DECIMAL(18,2))) OVER (PARTITION BY customer_id ORDER BY arrival_seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS new_t,
             CAST(SUM(CAST(amount AS DECIMAL(18,2))) OVER (PARTITION BY customer_id ORDER BY arrival_seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DECIMAL(18,2)) AS old_t
      FROM e)
SELECT customer_id, arrival_seq AS change_seq, 1 AS op_order, '+I' AS op, new_t AS total
FROM r WHERE old_t IS NULL AND new_t IS NOT NULL
UNION ALL
SELECT customer_id, arrival_seq, 0, '-U', old_t FROM r WHERE old_t IS NOT NULL AND new_t <> old_t
UNION ALL
SELECT customer_id, arrival_seq, 1, '+U', new_t FROM r WHERE old_t IS NOT NULL AND new_t <> old_t
