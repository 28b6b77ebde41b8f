WITH asked AS (
    SELECT seq, customer_id, book_id, order_date - 30 AS since_date FROM (${distinct_requests})
    WHERE kind = 'create_order' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), recent AS (FROM asked JOIN sales_orders USING (customer_id) WHERE order_date >= since_date)
SELECT asked.*, coalesce(orders, 0) AS order_count, last_order_id,
       coalesce(units, 0)::BIGINT AS book_units, coalesce(amounts, 0)::DECIMAL(22, 2) AS paid
FROM asked
LEFT JOIN (SELECT seq, count(*) AS orders, last(order_id ORDER BY order_date, order_id) AS last_order_id
           FROM recent GROUP BY seq) USING (seq)
LEFT JOIN (SELECT seq, sum(quantity) AS units FROM recent JOIN order_lines USING (order_id, book_id)
           GROUP BY seq) USING (seq)
LEFT JOIN (SELECT seq, sum(amount) AS amounts FROM recent JOIN payments USING (order_id)
           WHERE payment_date >= since_date GROUP BY seq) USING (seq)
