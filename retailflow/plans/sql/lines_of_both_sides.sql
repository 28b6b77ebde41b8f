SELECT 'sale' AS side, line_id, order_id AS header_id, book_id, quantity, unit_price FROM order_lines
UNION ALL SELECT 'purchase', line_id, purchase_id, book_id, quantity, unit_price FROM purchase_lines
