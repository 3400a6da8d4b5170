WITH topic_orders AS (
WITH m AS (SELECT DISTINCT * FROM topic_records),
j AS (SELECT *, json_valid(msg_value) AS ok_json FROM m WHERE msg_value IS NOT NULL),
k AS (SELECT *, json_keys(msg_value) AS ks, json_type(msg_value, '$.amount') AS amt_type,
             TRY_CAST(json_extract_string(msg_value, '$.amount') AS DECIMAL(10,2)) AS amount,
             TRY_CAST(json_extract_string(msg_value, '$.amount') AS DECIMAL(38,18)) AS wide
      FROM j WHERE ok_json AND json_type(msg_value) = 'OBJECT')
SELECT topic, topic_partition, msg_offset, json_extract_string(msg_value, '$.order') AS order_id, amount, msg_ts
FROM k
WHERE json_type(msg_value, '$.order') = 'VARCHAR' AND amt_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND len(ks) = len(list_distinct(ks)) AND amount IS NOT NULL AND CAST(amount AS DECIMAL(38,18)) = wide
), csv_orders AS (
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS x FROM csv_order_lines),
m AS (SELECT *, regexp_full_match(x, ' *("(?:[^"]|"")*"|[^," ]*(?: +[^," ]+)*) *, *("(?:[^"]|"")*"|[^," ]*(?: +[^," ]+)*) *, *("(?:[^"]|"")*"|[^," ]*(?: +[^," ]+)*) *') AS ok3,
             regexp_extract(x, '^ *("(?:[^"]|"")*"|[^," ]*(?: +[^," ]+)*) *, *("(?:[^"]|"")*"|[^," ]*(?: +[^," ]+)*) *, *("(?:[^"]|"")*"|[^," ]*(?: +[^," ]+)*) *$', ['a','b','c']) AS g FROM l),
u AS (SELECT file_name, line_no, ok3,
             CASE WHEN starts_with(g.a, '"') THEN replace(g.a[2:-2], '""', '"') ELSE regexp_replace(g.a, '^ +| +$', '', 'g') END AS a,
             CASE WHEN starts_with(g.b, '"') THEN replace(g.b[2:-2], '""', '"') ELSE regexp_replace(g.b, '^ +| +$', '', 'g') END AS b,
             CASE WHEN starts_with(g.c, '"') THEN replace(g.c[2:-2], '""', '"') ELSE regexp_replace(g.c, '^ +| +$', '', 'g') END AS c FROM m),
v AS (SELECT file_name, line_no, a AS order_id, b AS customer, TRY_CAST(c AS DECIMAL(10,2)) AS amount, ok3, c,
             TRY_CAST(c AS DECIMAL(38,18)) AS wide FROM u)
SELECT file_name, line_no, order_id, customer, amount FROM v
WHERE ok3 AND order_id <> '' AND customer <> '' AND regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND amount IS NOT NULL AND CAST(amount AS DECIMAL(38,18)) = wide
), a AS (
SELECT 0 AS rank, 'feed' AS source, order_id, customer_id, CAST(ROUND(amount, 2) AS DECIMAL(18,2)) AS amount,
       NULL::TIMESTAMP AS ts, '' AS name, arrival_seq AS major, 0 AS minor FROM (SELECT DISTINCT * FROM order_events)
UNION ALL SELECT 1, 'topic', order_id, NULL, amount, msg_ts, topic, topic_partition, msg_offset FROM topic_orders
UNION ALL SELECT 2, 'csv', order_id, customer, amount, NULL, file_name, line_no, 0 FROM csv_orders),
k AS (SELECT * REPLACE (lower(regexp_replace(order_id, '^\s+|\s+$', '', 'g')) AS order_id) FROM a),
n AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY rank, ts, name, major, minor) AS place FROM k WHERE order_id <> ''),
c AS (SELECT order_id, COUNT(DISTINCT rank) AS n_sources FROM n GROUP BY order_id)
SELECT order_id, source, customer_id, amount, n_sources FROM n JOIN c USING (order_id) WHERE place = 1
