WITH shipping AS (
    SELECT order_id, count(*) AS shipment_count,
           min(ship_date) FILTER (lower(strip_accents(rtrim(status, ' '))) IN ('enviado', 'entregado'))
               AS shipped_date
    FROM shipments GROUP BY ALL
), balances AS (
    SELECT DISTINCT order_id, payment_date,
           total - sum(amount) OVER (PARTITION BY order_id ORDER BY payment_date) AS balance
    FROM payments JOIN sales_orders USING (order_id)
), settled AS (
    SELECT order_id, min(payment_date) AS settled_date FROM balances b
    WHERE NOT EXISTS (FROM balances later WHERE later.order_id = b.order_id
                      AND later.payment_date >= b.payment_date AND later.balance > 0)
    GROUP BY ALL
)
SELECT order_id, order_date, total, coalesce(shipment_count, 0) AS shipment_count, shipped_date,
       if(shipped_date IS NULL, NULL, total - (
           SELECT coalesce(sum(amount), 0) FROM payments p
           WHERE p.order_id = o.order_id AND payment_date <= shipped_date
       ))::DECIMAL(22, 2) AS due_at_shipping,
       settled_date, (shipped_date - order_date)::INT AS days_to_ship,
       (settled_date - order_date)::INT AS days_to_settle
FROM sales_orders o LEFT JOIN shipping USING (order_id) LEFT JOIN settled USING (order_id)
