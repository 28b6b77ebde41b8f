SELECT book_id, b.stock AS opening_stock,
       coalesce(sum(quantity) FILTER (kind = 'entrada'), 0)::BIGINT AS units_in,
       coalesce(sum(quantity) FILTER (kind = 'salida'), 0)::BIGINT AS units_out,
       b.stock + units_in - units_out AS stock
FROM books b LEFT JOIN (${stock_movements}) USING (book_id) GROUP BY book_id, b.stock
