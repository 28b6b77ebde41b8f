-- Each declared reference with the loaded records that use it, and whether their parent is missing.
WITH loaded AS (${csv_loaded}),
declared(table_name, column_name, place, parent) AS (VALUES
    ('books', 'publisher_id', 6, 'publishers'),
    ('book_authors', 'book_id', 1, 'books'),
    ('book_authors', 'author_id', 2, 'authors'),
    ('sales_orders', 'customer_id', 2, 'customers'),
    ('order_lines', 'order_id', 2, 'sales_orders'),
    ('order_lines', 'book_id', 3, 'books'),
    ('payments', 'order_id', 2, 'sales_orders'),
    ('employees', 'branch_id', 4, 'branches'),
    ('shipments', 'order_id', 2, 'sales_orders')
), used AS (SELECT declared.*, line_seq, v[place] AS id FROM declared LEFT JOIN loaded USING (table_name))
SELECT used.*, id IS NOT NULL AND p.line_seq IS NULL AS broken
FROM used LEFT JOIN loaded p ON p.table_name = parent AND p.v[1] = id
