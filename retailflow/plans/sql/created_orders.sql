-- The orders that the desk creates, each with the value of its first line.
SELECT seq AS order_seq, customer_id, order_date, quantity * unit_price AS first_line,
       (SELECT coalesce(max(order_id), 0) FROM sales_orders) + row_number() OVER (ORDER BY seq)
           AS created_id
FROM (${judged_order_requests}) WHERE kind = 'create_order' AND outcome = 'accepted'
