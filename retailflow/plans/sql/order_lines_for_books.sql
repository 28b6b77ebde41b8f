SELECT line_id, order_id, book_id
FROM order_lines SEMI JOIN (FROM shop_requests WHERE kind = 'add_line') USING (order_id, book_id)
