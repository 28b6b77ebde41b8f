SELECT book_id, title, sum(quantity)::BIGINT AS units_sold
FROM order_lines JOIN books USING (book_id)
GROUP BY ALL ORDER BY units_sold DESC, book_id LIMIT 5
