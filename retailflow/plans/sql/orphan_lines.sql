SELECT line_id, order_id, book_id,
       order_id NOT IN (SELECT order_id FROM sales_orders) AS order_missing,
       book_id NOT IN (SELECT book_id FROM books) AS book_missing
FROM order_lines WHERE order_missing OR book_missing
