SELECT side, line_id, header_id, book_id, quantity, unit_price,
       (quantity * unit_price)::DECIMAL(22, 2) AS subtotal, seq AS last_seq
FROM (
    SELECT *, NULL::BIGINT AS seq, 'insert' AS op FROM (${lines_of_both_sides})
    UNION ALL
    SELECT side, line_id, header_id, book_id, new_quantity, new_unit_price, seq, op
    FROM (${distinct_changes}) WHERE sound
)
QUALIFY row_number() OVER (PARTITION BY side, line_id ORDER BY seq DESC NULLS LAST) = 1 AND op <> 'delete'
