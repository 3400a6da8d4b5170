WITH e AS (SELECT order_id, status_ms, MAX(upper(regexp_replace(status, '^\s+|\s+$', '', 'g'))) AS status FROM shipment_events
           WHERE regexp_replace(status, '^\s+|\s+$', '', 'g') <> '' GROUP BY order_id, status_ms),
c AS (SELECT * FROM e QUALIFY status IS DISTINCT FROM LAG(status) OVER (PARTITION BY order_id ORDER BY status_ms)),
h AS (SELECT order_id, ROW_NUMBER() OVER w AS period_no, status, status_ms AS valid_from_ms, LEAD(status_ms) OVER w AS valid_to_ms
      FROM c WINDOW w AS (PARTITION BY order_id ORDER BY status_ms))
SELECT * FROM h
