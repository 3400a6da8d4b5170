WITH o AS (SELECT order_id, MIN(order_ms) AS order_ms, arg_min(customer_id, arrival_seq) AS customer_id
           FROM order_events GROUP BY order_id),
s AS (SELECT order_id, MIN(CASE WHEN upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'SHIPPED' THEN status_ms END) AS sh,
             MIN(CASE WHEN upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'DELIVERED' THEN status_ms END) AS de
      FROM shipment_events GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_ms, s.sh - o.order_ms AS ship_delay_ms, s.de - o.order_ms AS deliver_delay_ms
FROM o LEFT JOIN s ON o.order_id = s.order_id
