SELECT 'customer_total' AS kind, customer_id AS row_id, total_spent AS function_value,
       total_spent AS direct_value
FROM (${sales_by_customer})
UNION ALL SELECT 'book_stock', book_id, stock, stock FROM books
