SELECT order_id, total, sum(subtotal)::DECIMAL(22, 2) AS line_sum
FROM sales_orders LEFT JOIN (${priced_order_lines}) USING (order_id) GROUP BY ALL ORDER BY order_id
