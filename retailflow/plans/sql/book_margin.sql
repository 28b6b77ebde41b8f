WITH figures AS (
    SELECT book_id, title,
           coalesce(sold.units, 0)::BIGINT AS units_sold,
           coalesce(sold.worth, 0)::DECIMAL(22, 2) AS revenue,
           coalesce(bought.units, 0)::BIGINT AS units_bought,
           coalesce(bought.worth, 0)::DECIMAL(22, 2) AS purchase_cost,
           (purchase_cost * 100)::HUGEINT * units_sold AS cents
    FROM books
    LEFT JOIN (SELECT book_id, sum(quantity) AS units, sum(quantity * unit_price) AS worth
               FROM order_lines GROUP BY ALL) sold USING (book_id)
    LEFT JOIN (SELECT book_id, sum(quantity) AS units, sum(quantity * unit_price) AS worth
               FROM purchase_lines GROUP BY ALL) bought USING (book_id)
)
SELECT * EXCLUDE (cents),
       CASE WHEN units_bought > 0 THEN
           (sign(cents) * ((2 * abs(cents) + units_bought) // (2 * units_bought)))::DECIMAL(22, 0) * 0.01
       END::DECIMAL(22, 2) AS cost_of_sales,
       (revenue - cost_of_sales)::DECIMAL(22, 2) AS margin
FROM figures
