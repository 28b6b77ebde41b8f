SELECT r.order_id, if(o.order_id IS NULL, 'unknown', 'deleted') AS outcome,
       (SELECT count(*) FROM order_lines l WHERE l.order_id = o.order_id) AS lines_removed,
       (SELECT count(*) FROM payments p WHERE p.order_id = o.order_id) AS payments_removed,
       (SELECT coalesce(sum(amount), 0) FROM payments p WHERE p.order_id = o.order_id)::DECIMAL(22, 2)
           AS amount_removed
FROM (SELECT DISTINCT order_id FROM shop_requests WHERE kind = 'delete_order' AND order_id NOTNULL) r
LEFT JOIN sales_orders o ON o.order_id = r.order_id
