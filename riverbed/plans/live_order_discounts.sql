WITH o AS (SELECT order_id, arrival_seq, customer_id, amount, MIN(poll_no) AS poll_no
           FROM (SELECT DISTINCT * FROM order_events) JOIN feed_polls ON arrival_seq BETWEEN order_from AND order_to
           GROUP BY ALL),
p AS (SELECT rule_seq, value, MIN(poll_no) AS rule_poll FROM discount_rules JOIN feed_polls ON rule_seq BETWEEN rule_from AND rule_to
      WHERE value IS NOT NULL AND strpos(value, ':') > 0 GROUP BY ALL),
t AS (SELECT rule_seq, rule_poll, regexp_replace(split_part(value, ':', 1), '^\s+|\s+$', '', 'g') AS c,
             regexp_replace(split_part(value, ':', 2), '^\s+|\s+$', '', 'g') AS t FROM p),
r AS (SELECT rule_seq, rule_poll, c, TRY_CAST(t AS DOUBLE) AS pct FROM t
      WHERE c <> '' AND regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')),
m AS (SELECT arrival_seq, max(struct_pack(p := rule_poll, s := rule_seq, pct := pct)) AS r
      FROM o JOIN r ON r.c = o.customer_id AND rule_poll <= poll_no GROUP BY arrival_seq)
SELECT order_id, arrival_seq, customer_id, amount, poll_no, m.r.s AS rule_seq, COALESCE(m.r.pct, 0.0) AS pct,
       amount * (1 - COALESCE(m.r.pct, 0.0) / 100) AS discounted
FROM o LEFT JOIN m USING (arrival_seq)
