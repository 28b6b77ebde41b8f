SELECT order_id, title, quantity, unit_price, subtotal
FROM (${priced_order_lines}) JOIN books USING (book_id)
ORDER BY order_id
