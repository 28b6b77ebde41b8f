SELECT book_id, title, stock, name AS publisher FROM books JOIN publishers USING (publisher_id)
