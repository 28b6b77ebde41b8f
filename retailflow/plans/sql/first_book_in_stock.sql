SELECT min(book_id) AS book_id, arg_min(stock, book_id) AS stock,
       (SELECT min(customer_id) FROM customers) AS customer_id
FROM books WHERE stock >= 5
