SELECT table_name || '_not_empty' AS check_name, row_count AS actual, 1::BIGINT AS expected,
       if(row_count >= 1, 'PASS', 'FAIL') AS verdict
FROM (${table_row_counts}) WHERE table_name IN ('books', 'customers', 'sales_orders', 'order_lines')
UNION ALL
SELECT *, if(actual = expected, 'PASS', 'FAIL')
FROM (
    SELECT 'orphan_lines', count(*) AS actual, 0 AS expected FROM (${orphan_lines})
    UNION ALL SELECT 'stock_view_rows', count(*), (SELECT count(publisher_id) FROM books)
              FROM (${book_stock_published})
    UNION ALL SELECT 'order_totals', count(*), 0 FROM (${repair_order_totals})
)
