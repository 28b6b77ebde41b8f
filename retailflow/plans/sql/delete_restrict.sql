SELECT table_name, row_id,
       CASE WHEN NOT known THEN 'unknown' WHEN child_count > 0 THEN 'blocked' ELSE 'deleted' END
           AS outcome,
       child_count
FROM (
    SELECT DISTINCT 'customers' AS table_name, customer_id AS row_id,
           customer_id IN (SELECT customer_id FROM customers) AS known,
           (SELECT count(*) FROM sales_orders o WHERE o.customer_id = r.customer_id) AS child_count
    FROM shop_requests r WHERE kind = 'delete_customer'
    UNION
    SELECT 'books', book_id, book_id IN (SELECT book_id FROM books),
           (SELECT count(*) FROM (${lines_of_both_sides}) l WHERE l.book_id = r.book_id)
    FROM shop_requests r WHERE kind = 'delete_book'
) WHERE row_id IS NOT NULL
