SELECT order_id, total, coalesce(p.paid, 0)::DECIMAL(22, 2) AS paid,
       (total - coalesce(p.paid, 0))::DECIMAL(22, 2) AS balance,
       CASE sign(balance) WHEN 0 THEN 'settled' WHEN 1 THEN 'open' ELSE 'overpaid' END AS verdict
FROM sales_orders LEFT JOIN (${paid_by_order}) p USING (order_id)
