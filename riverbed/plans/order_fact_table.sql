WITH o AS (SELECT DISTINCT ON (order_id) order_id, customer_id, order_ms, amount FROM order_events ORDER BY order_id, arrival_seq),
p AS (SELECT rule_seq, regexp_replace(split_part(value, ':', 1), '^\s+|\s+$', '', 'g') AS c,
             regexp_replace(split_part(value, ':', 2), '^\s+|\s+$', '', 'g') AS t
      FROM discount_rules WHERE value IS NOT NULL AND strpos(value, ':') > 0),
r AS (SELECT c AS customer_id, arg_max(TRY_CAST(t AS DOUBLE), rule_seq) AS pct FROM p
      WHERE c <> '' AND regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') GROUP BY c),
s AS (SELECT order_id, max(struct_pack(ms := status_ms, st := upper(regexp_replace(status, '^\s+|\s+$', '', 'g')))) AS s FROM shipment_events
      WHERE regexp_replace(status, '^\s+|\s+$', '', 'g') <> '' GROUP BY order_id)
SELECT order_id, customer_id, order_ms, amount, COALESCE(pct, 0.0) AS pct, amount * (1 - COALESCE(pct, 0.0) / 100) AS net,
       s.s.st AS status, s.s.ms AS status_ms
FROM o LEFT JOIN r USING (customer_id) LEFT JOIN s USING (order_id)
