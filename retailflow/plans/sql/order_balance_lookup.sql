SELECT order_id, coalesce(p.paid, 0)::DECIMAL(22, 2) AS paid,
       (total - coalesce(p.paid, 0))::DECIMAL(22, 2) AS balance,
       (coalesce(total, 0) - coalesce(p.paid, 0))::DECIMAL(22, 2) AS balance_from_zero
FROM (SELECT DISTINCT order_id FROM shop_requests WHERE order_id IS NOT NULL)
LEFT JOIN (${paid_by_order}) p USING (order_id) LEFT JOIN sales_orders USING (order_id)
