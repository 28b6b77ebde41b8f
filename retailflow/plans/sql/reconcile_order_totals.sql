SELECT order_id, sum(subtotal)::DECIMAL(22, 2) AS line_sum, total,
       if(sum(subtotal) = total, 'OK', 'FAIL') AS verdict
FROM (${order_details}) GROUP BY order_id, total
