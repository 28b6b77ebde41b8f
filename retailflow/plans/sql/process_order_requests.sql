-- A new order takes over any orphan lines and payments that already carry its id.
SELECT s.order_id, customer_id, status, (s.total + coalesce(l.worth, 0))::DECIMAL(22, 2) AS total,
       (s.paid + coalesce(p.paid, 0))::DECIMAL(22, 2) AS paid,
       (s.total + coalesce(l.worth, 0) - s.paid - coalesce(p.paid, 0))::DECIMAL(22, 2) AS balance
FROM (${served_orders}) s
LEFT JOIN (SELECT order_id, sum(subtotal) AS worth FROM (${priced_order_lines}) GROUP BY ALL) l
    ON l.order_id = if(origin = 'created', s.order_id, NULL)
LEFT JOIN (${paid_by_order}) p ON p.order_id = if(origin = 'created', s.order_id, NULL)
