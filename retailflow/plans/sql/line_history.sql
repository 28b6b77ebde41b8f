WITH events AS (
    SELECT *, 'insert' AS op FROM (${lines_of_both_sides})
    UNION ALL BY NAME
    SELECT side, line_id, header_id, book_id, new_quantity AS quantity, new_unit_price AS unit_price,
           op, seq, changed_at
    FROM (${distinct_changes}) WHERE sound
), spans AS (
    SELECT *, lead(seq) OVER line AS to_seq, lead(changed_at) OVER line AS valid_to FROM events
    WINDOW line AS (PARTITION BY side, line_id ORDER BY seq NULLS FIRST)
)
SELECT side, line_id, row_number() OVER (PARTITION BY side, line_id ORDER BY seq NULLS FIRST) AS version,
       header_id, book_id, quantity, unit_price, seq AS from_seq, to_seq, changed_at AS valid_from, valid_to
FROM spans WHERE op <> 'delete'
