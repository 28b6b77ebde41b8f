WITH targets AS (SELECT DISTINCT table_name AS target FROM (${csv_field_rules})),
files AS (
    SELECT table_name, count(*) FILTER (line_no <> 1 AND content NOT IN ('', chr(13))) AS records
    FROM import_lines GROUP BY table_name, file_name
), held(target, stored) AS (
    SELECT 'publishers', count(*) FROM publishers
    UNION ALL SELECT kind || 's', count(*) FROM partners WHERE kind IN ('author', 'supplier') GROUP BY kind
    UNION ALL SELECT 'books', count(*) FROM books
    UNION ALL SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'book_authors', count(*) FROM book_authors
    UNION ALL SELECT 'sales_orders', count(*) FROM sales_orders
    UNION ALL SELECT 'order_lines', count(*) FROM order_lines
    UNION ALL SELECT 'payments', count(*) FROM payments
    UNION ALL SELECT 'shipments', count(*) FROM shipments
)
SELECT target AS table_name, count(records) AS file_count,
       count(*) FILTER (records = 0) AS idle_file_count,
       coalesce(sum(records), 0)::BIGINT AS record_count, coalesce(max(stored), 0) AS row_count,
       CASE WHEN target IS NULL THEN 'ignore' WHEN record_count > 0 THEN 'replace'
            WHEN file_count > 0 THEN 'empty' ELSE 'keep'
       END AS action
FROM targets LEFT JOIN held USING (target) FULL JOIN files ON files.table_name = target
GROUP BY target
