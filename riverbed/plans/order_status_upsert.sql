WITH e AS (SELECT DISTINCT order_id, upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, status_ms FROM shipment_events
           WHERE status IS NOT NULL AND upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) <> '')
SELECT order_id, max(struct_pack(ms := status_ms, st := status)).st AS status,
       max(struct_pack(ms := status_ms, st := status)).ms AS status_ms, COUNT(*) AS n_events
FROM e GROUP BY order_id
