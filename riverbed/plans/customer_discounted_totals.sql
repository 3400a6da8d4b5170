WITH p AS (SELECT rule_seq,
                  regexp_replace(split_part(value, ':', 1), '^\s+|\s+$', '', 'g') AS c,
                  regexp_replace(split_part(value, ':', 2), '^\s+|\s+$', '', 'g') AS t
           FROM discount_rules WHERE value IS NOT NULL AND strpos(value, ':') > 0),
v AS (SELECT rule_seq, c AS customer_id, TRY_CAST(t AS DOUBLE) AS pct FROM p
      WHERE c <> '' AND regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')),
r AS (SELECT customer_id, arg_max(pct, rule_seq) AS pct FROM v GROUP BY customer_id)
SELECT o.customer_id, COUNT(*) AS orders, COALESCE(MAX(r.pct), 0.0) AS pct, SUM(o.amount) AS gross,
       SUM(o.amount * (1 - COALESCE(r.pct, 0.0) / 100)) AS net
FROM (SELECT DISTINCT * FROM order_events) o LEFT JOIN r ON o.customer_id = r.customer_id
GROUP BY o.customer_id
