SELECT seq, book_id, coalesce(stock, 0) AS stock
FROM (${distinct_requests}) LEFT JOIN books USING (book_id)
WHERE kind IN ('create_order', 'add_line')
