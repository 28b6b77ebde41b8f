WITH loaded AS MATERIALIZED (${csv_loaded}),
refs AS MATERIALIZED (
    SELECT r.line_seq, p.line_seq AS parent_seq,
           row_number() OVER (PARTITION BY r.line_seq ORDER BY place) AS nth
    FROM (${csv_references}) r LEFT JOIN loaded p ON p.table_name = parent AND p.v[1] = id
    WHERE id IS NOT NULL
), orphans AS (
    SELECT line_seq FROM refs
    WHERE parent_seq IS NULL OR parent_seq IN (SELECT line_seq FROM refs WHERE parent_seq IS NULL)
), highest(table_name, last_id) AS (
    SELECT 'publishers', coalesce(max(publisher_id), 0) FROM publishers
    UNION ALL SELECT 'authors', coalesce(max(partner_id), 0) FROM partners WHERE kind = 'author'
    UNION ALL SELECT 'books', coalesce(max(book_id), 0) FROM books
    UNION ALL SELECT 'customers', coalesce(max(customer_id), 0) FROM customers
    UNION ALL SELECT 'sales_orders', coalesce(max(order_id), 0) FROM sales_orders
    UNION ALL SELECT 'order_lines', coalesce(max(line_id), 0) FROM order_lines
    UNION ALL SELECT 'payments', coalesce(max(payment_id), 0) FROM payments
    UNION ALL SELECT 'book_authors', NULL
), holders AS (
    SELECT holding_table, lower(strip_accents(rtrim(name, ' '))) AS held, min(id) AS stored_id
    FROM (SELECT 'publishers' AS holding_table, name, publisher_id AS id FROM publishers
          UNION ALL SELECT 'customers', email, customer_id FROM customers)
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN stored_id IS NOT NULL THEN 'matched'
                   WHEN line_seq IN (FROM orphans) THEN 'orphan' ELSE 'inserted' END AS outcome
    FROM loaded JOIN highest USING (table_name)
    LEFT JOIN holders ON holding_table = table_name
        AND held = lower(strip_accents(rtrim(v[if(table_name = 'customers', 4, 2)], ' ')))
), numbered AS MATERIALIZED (
    SELECT line_seq, table_name, outcome, v, if(outcome = 'inserted',
        last_id + row_number() OVER (PARTITION BY table_name, outcome ORDER BY line_seq), stored_id)
        AS row_id
    FROM judged
), links AS MATERIALIZED (
    SELECT refs.*, p.row_id AS parent_id, if(c.table_name = 'order_lines', c.v, NULL) AS line
    FROM refs JOIN numbered c USING (line_seq) JOIN numbered p ON p.line_seq = parent_seq
    WHERE c.outcome = 'inserted'
)
SELECT line_seq, table_name, outcome, row_id, first_ref, second_ref,
       CASE WHEN outcome <> 'inserted' THEN NULL
            WHEN table_name = 'sales_orders' THEN coalesce(worth, 0)
            WHEN table_name = 'books' THEN v[5]::BIGINT - coalesce(units, 0)::BIGINT
       END::DECIMAL(22, 2) AS final_value
FROM numbered
LEFT JOIN (SELECT line_seq, max(parent_id) FILTER (nth = 1) AS first_ref,
                  max(parent_id) FILTER (nth = 2) AS second_ref FROM links GROUP BY ALL) USING (line_seq)
LEFT JOIN (SELECT parent_seq AS line_seq, sum(line[4]::INT) AS units,
                  sum(line[4]::INT * line[5]::DECIMAL(22, 2)) AS worth
           FROM links GROUP BY ALL) USING (line_seq)
