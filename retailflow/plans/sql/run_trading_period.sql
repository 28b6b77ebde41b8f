WITH good_books AS (
    FROM books
    WHERE (publisher_id IS NULL OR publisher_id IN (SELECT publisher_id FROM publishers))
      AND (category_id IS NULL OR category_id IN (SELECT category_id FROM categories))
), good_orders AS (FROM sales_orders SEMI JOIN customers USING (customer_id)),
sold AS (FROM order_lines SEMI JOIN good_orders USING (order_id) SEMI JOIN good_books USING (book_id)),
bought AS (FROM purchase_lines SEMI JOIN purchases USING (purchase_id) SEMI JOIN good_books USING (book_id)),
taken AS (
    WITH books AS (FROM good_books), sales_orders AS (FROM good_orders)
    FROM (${judged_order_requests}) WHERE outcome = 'accepted'
), created AS (
    SELECT seq, (SELECT coalesce(max(order_id), 0) FROM good_orders) + row_number() OVER (ORDER BY seq) AS new_id
    FROM taken WHERE kind = 'create_order'
), booked AS (
    SELECT t.*, if(kind = 'create_order' OR order_id IS NULL, new_id, order_id) AS target,
           kind IN ('create_order', 'add_line') AS sells
    FROM taken t LEFT JOIN created c ON c.seq = if(kind = 'create_order', t.seq, order_seq)
), merged AS (
    WITH order_lines AS (FROM sold), purchase_lines AS (FROM bought) FROM (${merge_line_changes})
), entries (table_name, row_id, worth) AS (
    SELECT if(side = 'sale', 'sales_orders', 'purchases'), header_id, subtotal FROM merged
    UNION ALL SELECT 'sales_orders', target, quantity * unit_price FROM booked WHERE sells
    UNION ALL SELECT 'books', book_id, quantity FROM bought
    UNION ALL SELECT 'books', book_id, -quantity::BIGINT FROM sold
    UNION ALL SELECT 'books', book_id, -quantity::BIGINT FROM booked WHERE sells
    UNION ALL SELECT 'books', book_id, stock_change FROM (${distinct_changes})
              WHERE sound AND (op <> 'update' OR stock_change <> 0)
), paid_in (row_id, amount) AS (
    SELECT order_id, amount FROM payments SEMI JOIN good_orders USING (order_id)
    UNION ALL SELECT target, amount FROM booked WHERE kind = 'register_payment'
), final_rows (table_name, row_id, opening) AS (
    SELECT 'sales_orders', order_id, 0 FROM good_orders
    UNION ALL SELECT 'sales_orders', new_id, 0 FROM created
    UNION ALL SELECT 'purchases', purchase_id, 0 FROM purchases
    UNION ALL SELECT 'books', book_id, stock FROM good_books
)
SELECT table_name, row_id, (opening + coalesce(worth, 0))::DECIMAL(22, 2) AS final_value,
       coalesce(entry_count, 0) AS entry_count,
       if(table_name = 'sales_orders', coalesce(amount, 0), NULL)::DECIMAL(22, 2) AS paid
FROM final_rows
LEFT JOIN (SELECT table_name, row_id, sum(worth) AS worth, count(*) AS entry_count FROM entries GROUP BY ALL)
    USING (table_name, row_id)
LEFT JOIN (SELECT row_id, sum(amount) AS amount FROM paid_in GROUP BY ALL) USING (row_id)
