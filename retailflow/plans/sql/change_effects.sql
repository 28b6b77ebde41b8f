-- Per side, the headers and books that its sound changes touch, before and after.
WITH changes AS (FROM (${distinct_changes}) WHERE sound),
headers AS (
    SELECT 'sale' AS side, 'sales_orders' AS table_name, order_id AS header_id, total FROM sales_orders
    UNION ALL SELECT 'purchase', 'purchases', purchase_id, total FROM purchases
), touched AS (
    SELECT side, header_id FROM changes
    UNION SELECT side, header_id FROM (${lines_of_both_sides}) SEMI JOIN changes USING (side, line_id)
)
SELECT side, table_name, header_id AS row_id, total::DECIMAL(22, 2) AS old_value,
       coalesce(sum(subtotal), 0)::DECIMAL(22, 2) AS new_value, count(line_id) AS entry_count
FROM headers JOIN touched USING (side, header_id)
LEFT JOIN (${merge_line_changes}) USING (side, header_id)
GROUP BY ALL
UNION ALL
SELECT side, 'books', book_id, stock, (stock + sum(stock_change))::DECIMAL(22, 2),
       count(*) FILTER (op <> 'update' OR stock_change <> 0)
FROM changes JOIN books USING (book_id) GROUP BY side, book_id, stock
