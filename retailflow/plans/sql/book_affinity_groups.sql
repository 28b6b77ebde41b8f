WITH RECURSIVE items AS (
    SELECT *, count(*) OVER (PARTITION BY book_id) AS orders
    FROM (SELECT DISTINCT order_id, book_id FROM order_lines JOIN books USING (book_id)
          WHERE quantity > 0)
), links AS (
    SELECT a.book_id AS one, b.book_id AS other
    FROM items a JOIN items b USING (order_id)
    GROUP BY one, other, a.orders, b.orders
    HAVING count(*) >= 3 AND 10 * count(*) >= a.orders + b.orders - count(*)
), reach(book_id, reached) AS (
    SELECT book_id, book_id FROM books
    UNION SELECT book_id, other FROM reach JOIN links ON one = reached
)
SELECT book_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT book_id, min(reached) AS group_id FROM reach GROUP BY ALL)
