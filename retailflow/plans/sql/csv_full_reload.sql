SELECT table_name, count(line_seq) AS record_count, count(line_seq) - count(rule) AS row_count,
       count(rule) AS rejected_count,
       count(*) FILTER (line_seq IN (SELECT line_seq FROM (${csv_references}) WHERE broken))
           AS orphan_count,
       coalesce(if(table_name = 'sales_orders', (SELECT sum(total) FROM (${csv_reload_order_totals})),
                   sum(CASE WHEN rule IS NOT NULL THEN 0
                            WHEN table_name = 'books' THEN v[5]::INT
                            WHEN table_name = 'order_lines' THEN v[4]::INT * v[5]::DECIMAL(10, 2)
                            WHEN table_name = 'payments' THEN v[4]::DECIMAL(10, 2)
                       END)), 0)::DECIMAL(22, 2) AS control_sum
FROM unnest(['publishers', 'authors', 'books', 'customers', 'book_authors', 'sales_orders',
             'order_lines', 'payments']) targets(table_name)
LEFT JOIN (${csv_verdicts}) USING (table_name)
GROUP BY table_name
