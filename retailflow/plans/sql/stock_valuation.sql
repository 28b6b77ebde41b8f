WITH layers AS (
    SELECT book_id, purchase_date, unit_price, least(quantity, stock + quantity - sum(quantity) OVER (
               PARTITION BY book_id ORDER BY purchase_date DESC, line_id DESC))::BIGINT AS units
    FROM (${purchase_lots}) JOIN books USING (book_id)
)
SELECT book_id, stock, coalesce(sum(units), 0)::BIGINT AS costed_units,
       coalesce(sum(units * unit_price), 0)::DECIMAL(22, 2) AS stock_value, count(units) AS lot_count,
       min(purchase_date) AS oldest_date, (DATE '2025-09-30' - oldest_date)::INT AS age_days
FROM books LEFT JOIN (FROM layers WHERE units > 0) USING (book_id)
WHERE stock > 0 GROUP BY book_id, stock
