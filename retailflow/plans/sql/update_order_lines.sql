SELECT seq, order_id, line_id, l.book_id,
       coalesce(lag(r.quantity) OVER (PARTITION BY order_id ORDER BY seq), l.quantity) AS old_quantity,
       r.quantity AS new_quantity, old_quantity::BIGINT - r.quantity AS stock_change,
       (line_sum - subtotal + r.quantity * r.unit_price)::DECIMAL(22, 2) AS total_after
FROM (${distinct_requests}) r
JOIN (
    SELECT *, sum(subtotal) OVER (PARTITION BY order_id) AS line_sum FROM (${priced_order_lines})
    QUALIFY line_id = min(line_id) OVER (PARTITION BY order_id)
) l USING (order_id)
WHERE kind = 'update_line' AND r.quantity IS NOT NULL AND r.unit_price IS NOT NULL
