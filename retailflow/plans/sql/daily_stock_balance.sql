WITH days AS (
    SELECT book_id, stock_date, sum(bought)::BIGINT AS units_in, sum(sold)::BIGINT AS units_out
    FROM (
        SELECT book_id, purchase_date AS stock_date, quantity AS bought, 0 AS sold
        FROM purchase_lines JOIN purchases USING (purchase_id)
        UNION ALL
        SELECT book_id, order_date, 0, quantity FROM order_lines JOIN sales_orders USING (order_id)
    ) GROUP BY ALL
)
SELECT days.*,
       (stock + sum(units_in - units_out) OVER (PARTITION BY book_id ORDER BY stock_date))::BIGINT
           AS closing_stock
FROM days JOIN books USING (book_id)
