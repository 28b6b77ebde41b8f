WITH created AS (${created_orders}),
held AS (FROM (${judged_order_requests}) WHERE kind <> 'create_order' AND order_id IS NULL),
orders AS (
    SELECT order_id, customer_id, order_date FROM sales_orders
    UNION ALL SELECT created_id, customer_id, order_date FROM created
), remaining AS (
    SELECT order_id AS created_id, row_number() OVER (ORDER BY order_date, order_id) AS new_id
    FROM orders
    WHERE order_id IN (SELECT order_id FROM shipments) OR (customer_id IN (
        SELECT customer_id FROM shop_requests WHERE kind = 'delete_customer')) IS NOT TRUE
), carried AS (
    -- What stored lines and payments bring to whichever order comes to hold their id.
    SELECT order_id, sum(subtotal) AS worth, sum(amount) AS paid
    FROM (FROM (${priced_order_lines}) UNION ALL BY NAME FROM payments) GROUP BY order_id
), late AS (
    SELECT order_seq, arg_max(listed_status, seq) FILTER (kind = 'set_status') AS new_status,
           sum(quantity * unit_price) FILTER (kind = 'add_line') AS added,
           sum(amount) FILTER (kind = 'register_payment') AS received
    FROM held WHERE outcome = 'accepted' GROUP BY order_seq
), accounts AS (
    SELECT created_id, new_id, customer_id, coalesce(new_status, 'pendiente') AS status,
           first_line + coalesce(early.worth, 0) + coalesce(added + coalesce(joining.worth, 0), 0)
               AS total,
           coalesce(early.paid, 0) + coalesce(joining.paid, 0) + coalesce(received, 0) AS paid
    FROM created JOIN remaining USING (created_id) JOIN late USING (order_seq)
    LEFT JOIN carried early ON early.order_id = created_id
    LEFT JOIN (FROM carried ANTI JOIN orders USING (order_id)) joining ON joining.order_id = new_id
)
SELECT seq, kind,
       CASE WHEN held.outcome <> 'accepted' THEN 'rejected'
            WHEN new_id IS NULL THEN 'order_deleted'
            ELSE 'accepted'
       END AS outcome,
       created_id, new_id AS order_id, a.customer_id, a.status,
       total::DECIMAL(22, 2) AS total, paid::DECIMAL(22, 2) AS paid
FROM held
LEFT JOIN created ON created.order_seq = if(held.outcome = 'accepted', held.order_seq, NULL)
LEFT JOIN accounts a USING (created_id)
