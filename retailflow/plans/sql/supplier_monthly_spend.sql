SELECT supplier_id, strftime(purchase_date, '%Y-%m') AS period,
       count(DISTINCT purchase_id) AS purchase_count, count(DISTINCT book_id) AS book_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(22, 2) AS spend
FROM purchases LEFT JOIN purchase_lines USING (purchase_id)
GROUP BY ALL
