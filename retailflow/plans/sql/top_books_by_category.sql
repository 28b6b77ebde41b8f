SELECT category_id, name AS category,
       row_number() OVER (PARTITION BY category_id ORDER BY units_sold DESC, book_id)::INT AS place,
       book_id, title, units_sold
FROM (SELECT book_id, sum(quantity)::BIGINT AS units_sold FROM order_lines GROUP BY ALL)
JOIN books USING (book_id) JOIN categories USING (category_id)
QUALIFY place <= 5
