WITH sold AS (
    SELECT book_id, sum(quantity)::BIGINT AS units FROM order_lines JOIN sales_orders USING (order_id)
    WHERE order_date BETWEEN DATE '2025-09-01' AND DATE '2025-09-30' GROUP BY ALL
), last_buys AS (
    SELECT DISTINCT ON (book_id) book_id, supplier_id, unit_price FROM (${purchase_lots})
    ORDER BY book_id, purchase_date DESC, line_id DESC
)
SELECT book_id, title, stock, coalesce(units, 0) AS units_sold,
       greatest(units_sold, 0) - stock AS units_to_buy, supplier_id, name AS supplier, contact,
       unit_price AS unit_cost, (units_to_buy * unit_price)::DECIMAL(22, 2) AS cost
FROM books LEFT JOIN sold USING (book_id) LEFT JOIN last_buys USING (book_id)
LEFT JOIN partners ON partner_id = supplier_id AND kind = 'supplier'
WHERE stock < greatest(units_sold, 0)
