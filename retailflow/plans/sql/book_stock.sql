SELECT book_id, title, price, stock, p.name AS publisher, c.name AS category
FROM books LEFT JOIN publishers p USING (publisher_id) LEFT JOIN categories c USING (category_id)
