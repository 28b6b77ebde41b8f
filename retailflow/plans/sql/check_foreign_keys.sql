SELECT 'books' AS table_name, book_id AS row_id, 'publisher_id' AS column_name,
       publisher_id AS missing_id
FROM books ANTI JOIN publishers USING (publisher_id) WHERE publisher_id IS NOT NULL
UNION ALL SELECT 'books', book_id, 'category_id', category_id
FROM books ANTI JOIN categories USING (category_id) WHERE category_id IS NOT NULL
UNION ALL SELECT 'sales_orders', order_id, 'customer_id', customer_id
FROM sales_orders ANTI JOIN customers USING (customer_id)
UNION ALL SELECT 'order_lines', line_id, 'order_id', order_id
FROM order_lines ANTI JOIN sales_orders USING (order_id)
UNION ALL SELECT 'order_lines', line_id, 'book_id', book_id
FROM order_lines ANTI JOIN books USING (book_id)
UNION ALL SELECT 'payments', payment_id, 'order_id', order_id
FROM payments ANTI JOIN sales_orders USING (order_id)
UNION ALL SELECT 'purchase_lines', line_id, 'purchase_id', purchase_id
FROM purchase_lines ANTI JOIN purchases USING (purchase_id)
UNION ALL SELECT 'purchase_lines', line_id, 'book_id', book_id
FROM purchase_lines ANTI JOIN books USING (book_id)
