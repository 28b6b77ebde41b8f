WITH changes AS (${distinct_changes}),
states AS (
    SELECT c.*,
           CASE WHEN before.seq IS NOT NULL THEN
                    if(before.op = 'delete', NULL,
                       (before.header_id, before.book_id, before.new_quantity, before.new_unit_price))
                WHEN stored.line_id IS NOT NULL THEN
                    (stored.header_id, stored.book_id, stored.quantity, stored.unit_price)
           END AS line
    FROM changes c
    ASOF LEFT JOIN (FROM changes WHERE sound) before
        ON before.side = c.side AND before.line_id = c.line_id AND c.seq > before.seq
    LEFT JOIN (${lines_of_both_sides}) stored ON stored.side = c.side AND stored.line_id = c.line_id
)
SELECT seq, side, op, line_id,
       CASE WHEN NOT sound THEN 'unsound'
            WHEN op = 'insert' THEN if(line IS NULL, NULL, 'already_exists')
            WHEN line IS NULL THEN 'missing_line'
            WHEN line <> (header_id, book_id, old_quantity, old_unit_price) THEN 'stale_values'
       END AS problem
FROM states WHERE problem IS NOT NULL
