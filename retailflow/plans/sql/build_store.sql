WITH good_books AS (
    FROM books
    WHERE (publisher_id IS NULL OR publisher_id IN (SELECT publisher_id FROM publishers))
      AND (category_id IS NULL OR category_id IN (SELECT category_id FROM categories))
), good_orders AS (FROM sales_orders SEMI JOIN customers USING (customer_id)),
sold AS (FROM order_lines SEMI JOIN good_orders USING (order_id) SEMI JOIN good_books USING (book_id)),
bought AS (FROM purchase_lines SEMI JOIN purchases USING (purchase_id) SEMI JOIN good_books USING (book_id)),
moved AS (SELECT quantity::BIGINT AS units FROM bought UNION ALL SELECT -quantity::BIGINT FROM sold),
written AS (
    SELECT 'sales_orders' AS table_name, count(*) AS kept,
           (SELECT sum(quantity * unit_price) FROM sold) AS figure
    FROM good_orders
    UNION ALL SELECT 'purchases', count(*), (SELECT sum(quantity * unit_price) FROM bought) FROM purchases
    UNION ALL SELECT 'books', count(*), (sum(stock) + (SELECT coalesce(sum(units), 0) FROM moved))::BIGINT
              FROM good_books
    UNION ALL SELECT 'order_lines', count(*), sum(quantity)::BIGINT FROM sold
    UNION ALL SELECT 'purchase_lines', count(*), sum(quantity)::BIGINT FROM bought
    UNION ALL SELECT 'payments', count(*), sum(amount) FROM payments SEMI JOIN good_orders USING (order_id)
    UNION ALL SELECT 'stock_movements', count(*), sum(units)::BIGINT FROM moved
)
SELECT table_name, coalesce(kept, raw.row_count) AS row_count,
       coalesce(raw.row_count - kept, 0) AS rejected_count,
       coalesce(figure, 0)::DECIMAL(22, 2) AS control_sum
FROM written FULL JOIN (${trade_row_counts}) raw USING (table_name)
