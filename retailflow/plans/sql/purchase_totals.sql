SELECT purchase_id, supplier_id, purchase_date, count(line_id) AS line_count,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(22, 2) AS total
FROM purchases LEFT JOIN purchase_lines USING (purchase_id) GROUP BY ALL
