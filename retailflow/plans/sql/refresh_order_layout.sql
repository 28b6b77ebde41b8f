WITH created AS (${created_orders}),
booked AS (
    SELECT r.* REPLACE (coalesce(created_id, order_id) AS order_id)
    FROM (${judged_order_requests}) r
    LEFT JOIN created c
        ON c.order_seq = if(kind = 'create_order', seq, if(order_id IS NULL, r.order_seq, NULL))
    WHERE outcome = 'accepted'
), after_desk AS (
    SELECT order_id, coalesce(o.order_date, c.order_date) AS order_date,
           coalesce(s.customer_id, o.customer_id) AS customer_id,
           coalesce(s.status, o.status) AS status, coalesce(s.total, o.total) AS total
    FROM sales_orders o FULL JOIN (${process_order_requests}) s USING (order_id)
    LEFT JOIN created c ON created_id = order_id
), orders AS (
    SELECT 'desk' AS stage, * FROM after_desk
    UNION ALL
    SELECT 'deletes', * FROM after_desk ANTI JOIN (
        SELECT order_id FROM shop_requests WHERE kind = 'delete_order'
        EXCEPT SELECT order_id FROM shipments
    ) USING (order_id)
), lines AS (
    SELECT order_id, book_id, quantity FROM order_lines
    UNION ALL SELECT order_id, book_id, quantity FROM booked WHERE kind IN ('create_order', 'add_line')
), receipts AS (
    SELECT order_id, payment_date, amount FROM payments
    UNION ALL SELECT order_id, request_day, amount FROM booked WHERE kind = 'register_payment'
), asked AS (
    SELECT unnest(['desk', 'deletes']) AS stage, seq, customer_id, book_id, order_date - 30 AS since
    FROM (${distinct_requests})
    WHERE kind = 'create_order' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), recent AS (FROM asked JOIN orders USING (stage, customer_id) WHERE order_date >= since)
SELECT stage, seq, customer_id, coalesce(placed, 0) AS order_count, last_order_id,
       coalesce(units, 0)::BIGINT AS book_units, coalesce(amounts, 0)::DECIMAL(22, 2) AS paid,
       coalesce(totals, 0)::DECIMAL(22, 2) AS total_sum, coalesce(pending, 0) AS pending_count
FROM asked
LEFT JOIN (SELECT stage, seq, count(*) AS placed, sum(total) AS totals,
                  count(*) FILTER (status = 'pendiente') AS pending,
                  last(order_id ORDER BY order_date, order_id) AS last_order_id
           FROM recent GROUP BY ALL) USING (stage, seq)
LEFT JOIN (SELECT stage, seq, sum(quantity) AS units FROM recent JOIN lines USING (order_id, book_id)
           GROUP BY ALL) USING (stage, seq)
LEFT JOIN (SELECT stage, seq, sum(amount) AS amounts FROM recent JOIN receipts USING (order_id)
           WHERE payment_date >= since GROUP BY ALL) USING (stage, seq)
