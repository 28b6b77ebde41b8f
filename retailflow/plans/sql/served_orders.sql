-- The orders that had a request accepted, as they stand after all requests.
WITH accepted AS (
    SELECT *, if(kind = 'create_order' OR order_id IS NULL, 'created', 'stored') AS origin,
           if(kind = 'create_order', seq, coalesce(order_id, order_seq)) AS order_ref
    FROM (${judged_order_requests}) WHERE outcome = 'accepted'
), effects AS (
    SELECT origin, order_ref, if(origin = 'stored', order_ref, NULL) AS stored_id,
           max(customer_id) FILTER (kind = 'create_order') AS new_customer,
           arg_max(listed_status, seq) FILTER (kind = 'set_status') AS new_status,
           sum(quantity * unit_price) FILTER (kind IN ('create_order', 'add_line')) AS added,
           sum(amount) FILTER (kind = 'register_payment') AS received
    FROM accepted GROUP BY origin, order_ref
)
SELECT origin, order_ref,
       coalesce(stored_id, (SELECT coalesce(max(order_id), 0) FROM sales_orders)
                           + row_number() OVER (PARTITION BY origin ORDER BY order_ref)) AS order_id,
       coalesce(new_customer, o.customer_id) AS customer_id,
       coalesce(new_status, o.status, 'pendiente') AS status,
       coalesce(added + coalesce(line_sum, 0), o.total)::DECIMAL(22, 2) AS total,
       (coalesce(received, 0) + coalesce(p.paid, 0))::DECIMAL(22, 2) AS paid
FROM effects
LEFT JOIN sales_orders o ON o.order_id = stored_id
LEFT JOIN (${order_line_sums}) l ON l.order_id = stored_id
LEFT JOIN (${paid_by_order}) p ON p.order_id = stored_id
