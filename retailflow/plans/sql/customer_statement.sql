SELECT *, (sum(amount) OVER (PARTITION BY customer_id ORDER BY entry_date, entry_kind, entry_id))
              ::DECIMAL(22, 2) AS balance
FROM (
    SELECT customer_id, 'order' AS entry_kind, order_id AS entry_id, order_id,
           order_date AS entry_date, total::DECIMAL(22, 2) AS amount
    FROM sales_orders
    UNION ALL
    SELECT customer_id, 'payment', payment_id, order_id, payment_date, -amount
    FROM payments JOIN sales_orders USING (order_id)
)
