SELECT *, stock_after < 0 AND stock_after - stock_change >= 0 AS oversold
FROM (
    SELECT seq, book_id, changed_at, stock_change,
           (stock + sum(stock_change) OVER (PARTITION BY book_id ORDER BY seq))::BIGINT AS stock_after
    FROM (${distinct_changes}) JOIN books USING (book_id)
    WHERE sound AND stock_change <> 0
)
