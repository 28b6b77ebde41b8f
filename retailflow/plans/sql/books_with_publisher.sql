SELECT book_id, title, publisher_id FROM books WHERE publisher_id IS NOT NULL
