FROM (
    SELECT order_id, o.total AS old_total, coalesce(sum(subtotal), 0)::DECIMAL(22, 2) AS total,
           count(line_id) AS line_count
    FROM sales_orders o LEFT JOIN (${priced_order_lines}) USING (order_id) GROUP BY ALL
) WHERE total <> old_total
