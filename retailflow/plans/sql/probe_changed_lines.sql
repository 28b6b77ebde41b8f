SELECT line_id, order_id, book_id, quantity, unit_price, count(*) OVER of_order AS line_count,
       (sum(subtotal) OVER of_order)::DECIMAL(22, 2) AS line_sum
FROM (${priced_order_lines})
WINDOW of_order AS (PARTITION BY order_id)
QUALIFY line_id IN (SELECT line_id FROM line_changes WHERE side = 'sale')
