WITH checked AS (
    SELECT seq, book_id, new_book_id,
           CASE WHEN book_id IS NULL OR new_book_id IS NULL THEN 'missing_value'
                WHEN book_id NOT IN (SELECT book_id FROM books) THEN 'unknown_book'
                WHEN new_book_id IN (SELECT book_id FROM books) THEN 'id_in_use'
           END AS fault
    FROM (${distinct_requests}) WHERE kind = 'rekey_book'
), judged AS (
    SELECT seq, book_id, new_book_id, coalesce(fault, if(
        row_number() OVER (PARTITION BY fault, book_id ORDER BY seq) = 1
            AND row_number() OVER (PARTITION BY fault, new_book_id ORDER BY seq) = 1,
        'accepted', 'conflict')) AS outcome
    FROM checked
)
SELECT *,
       if(outcome = 'accepted', (SELECT count(*) FROM order_lines l WHERE l.book_id = j.book_id), 0)
           AS order_lines_changed,
       if(outcome = 'accepted', (SELECT count(*) FROM purchase_lines l WHERE l.book_id = j.book_id), 0)
           AS purchase_lines_changed
FROM judged j
