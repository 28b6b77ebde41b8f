WITH requests AS (
    SELECT seq, kind, order_id, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS nth,
           row_number() OVER (PARTITION BY order_id, kind ORDER BY seq) AS nth_of_kind
    FROM (${distinct_requests}) WHERE kind IN ('delete_line', 'delete_last_line')
), lines AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS line_count,
           sum(subtotal) OVER (PARTITION BY order_id) AS line_sum,
           row_number() OVER (PARTITION BY order_id ORDER BY line_id) AS place
    FROM (${priced_order_lines})
), ends AS (
    SELECT *, 'delete_line' AS kind, place AS nth_of_kind FROM lines
    UNION ALL SELECT *, 'delete_last_line', line_count - place + 1 FROM lines
)
SELECT seq, kind, order_id, line_id, book_id, quantity, line_count - nth AS lines_left,
       (line_sum - sum(subtotal) OVER (PARTITION BY order_id ORDER BY seq))::DECIMAL(22, 2)
           AS total_after
FROM requests JOIN ends USING (order_id, kind, nth_of_kind) WHERE nth <= line_count
