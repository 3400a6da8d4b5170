WITH p AS (SELECT rule_seq,
                  regexp_replace(split_part(value, ':', 1), '^\s+|\s+$', '', 'g') AS c,
                  regexp_replace(split_part(value, ':', 2), '^\s+|\s+$', '', 'g') AS t
           FROM discount_rules WHERE value IS NOT NULL AND strpos(value, ':') > 0),
v AS (SELECT rule_seq, c AS customer_id, TRY_CAST(t AS DOUBLE) AS pct FROM p
      WHERE c <> '' AND regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
SELECT customer_id, arg_max(pct, rule_seq) AS pct, MAX(rule_seq) AS rule_seq FROM v GROUP BY customer_id
