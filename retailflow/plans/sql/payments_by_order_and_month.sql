SELECT order_id, period, payment_count, paid,
       (sum(paid) OVER (PARTITION BY order_id ORDER BY period))::DECIMAL(22, 2) AS paid_to_date,
       (total - paid_to_date)::DECIMAL(22, 2) AS balance
FROM (
    SELECT order_id, strftime(payment_date, '%Y-%m') AS period, count(*) AS payment_count,
           sum(amount)::DECIMAL(22, 2) AS paid
    FROM payments GROUP BY ALL
) LEFT JOIN sales_orders USING (order_id)
