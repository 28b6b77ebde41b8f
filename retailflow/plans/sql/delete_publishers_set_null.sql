SELECT book_id, title, b.publisher_id AS old_publisher_id,
       nullif(b.publisher_id, deleted.publisher_id) AS publisher_id,
       deleted.publisher_id IS NOT NULL AS cleared
FROM books b LEFT JOIN (
    FROM publishers SEMI JOIN (FROM shop_requests WHERE kind = 'delete_publisher') USING (publisher_id)
) deleted ON deleted.publisher_id = b.publisher_id
