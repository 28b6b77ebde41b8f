WITH requests AS (FROM (${judged_order_requests}) WHERE kind = 'add_line' AND order_seq IS NULL)
SELECT seq, outcome, order_id, book_id,
       row_number() OVER (ORDER BY seq) + (SELECT coalesce(max(line_id), 0) FROM order_lines) AS line_id,
       (coalesce(line_sum, 0) + sum(quantity * unit_price) OVER (PARTITION BY order_id ORDER BY seq))
           ::DECIMAL(22, 2) AS total_after,
       (stock - sum(quantity) OVER (PARTITION BY book_id ORDER BY seq))::BIGINT AS stock_after
FROM requests JOIN (${order_line_sums}) USING (order_id) JOIN books USING (book_id)
WHERE outcome = 'accepted'
UNION ALL BY NAME
SELECT seq, outcome, order_id, book_id FROM requests WHERE outcome <> 'accepted'
