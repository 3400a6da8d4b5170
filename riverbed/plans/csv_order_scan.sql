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
