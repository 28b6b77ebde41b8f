-- The four kinds of order request, each with its outcome.
WITH requests AS (
    SELECT *, book_id IN (SELECT book_id FROM books) AS book_known,
           book_id IS NULL OR quantity IS NULL OR unit_price IS NULL AS lacks_line
    FROM (${distinct_requests})
), creations AS (
    SELECT *, CASE WHEN lacks_line OR customer_id IS NULL OR order_date IS NULL THEN 'missing_value'
                   WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
                   WHEN NOT book_known THEN 'unknown_book'
                   ELSE 'accepted'
              END AS outcome
    FROM requests WHERE kind = 'create_order'
)
FROM creations
UNION ALL
SELECT r.*,
       CASE WHEN r.kind = 'register_payment' AND r.method IS NOT NULL AND r.listed_method IS NULL
                THEN 'invalid_method'
            WHEN r.kind = 'set_status' AND r.status IS NOT NULL AND r.listed_status IS NULL
                THEN 'invalid_status'
            WHEN (r.order_id IS NULL AND r.order_seq IS NULL)
              OR (r.kind = 'add_line' AND r.lacks_line)
              OR (r.kind = 'register_payment' AND (r.amount IS NULL OR r.method IS NULL))
              OR (r.kind = 'set_status' AND r.status IS NULL) THEN 'missing_value'
            WHEN o.order_id IS NULL AND (r.order_id IS NOT NULL OR c.seq IS NULL OR c.seq >= r.seq)
                THEN 'unknown_order'
            WHEN r.kind = 'add_line' AND NOT r.book_known THEN 'unknown_book'
            ELSE 'accepted'
       END
FROM requests r
LEFT JOIN sales_orders o ON o.order_id = r.order_id
LEFT JOIN (FROM creations WHERE outcome = 'accepted') c ON c.seq = r.order_seq
WHERE r.kind IN ('add_line', 'register_payment', 'set_status')
