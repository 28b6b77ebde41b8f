SELECT 'publishers' AS table_name, count(*) AS row_count FROM publishers
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'books', count(*) FROM books
UNION ALL SELECT 'sales_orders', count(*) FROM sales_orders
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'purchase_lines', count(*) FROM purchase_lines
