WITH RECURSIVE items AS (SELECT DISTINCT order_id, book_id FROM order_lines WHERE quantity > 0),
threshold AS (SELECT greatest(5, (count(DISTINCT order_id) + 99999) // 100000) FROM items),
held(order_id, book_ids) AS (
    SELECT order_id, [book_id] FROM items
    UNION ALL
    SELECT order_id, list_append(book_ids, book_id)
    FROM held JOIN items USING (order_id) WHERE book_id > book_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY book_ids, book_id) >= (FROM threshold)
)
SELECT book_ids, len(book_ids)::INT AS set_size, count(*) AS order_count
FROM held WHERE len(book_ids) > 1 GROUP BY book_ids
