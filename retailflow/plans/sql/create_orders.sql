WITH requests AS (
    SELECT *, if(outcome = 'accepted', row_number() OVER (PARTITION BY outcome ORDER BY seq), NULL) AS nth
    FROM (${judged_order_requests}) WHERE kind = 'create_order'
)
SELECT seq, outcome,
       nth + (SELECT coalesce(max(order_id), 0) FROM sales_orders) AS order_id,
       nth + (SELECT coalesce(max(line_id), 0) FROM order_lines) AS line_id,
       customer_id, order_date, if(nth > 0, 'pendiente', NULL) AS status,
       if(nth > 0, quantity * unit_price, NULL)::DECIMAL(22, 2) AS total
FROM requests
