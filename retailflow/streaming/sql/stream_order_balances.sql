SELECT order_id, count(*) AS payment_count, sum(amount)::DECIMAL(22, 2) AS paid,
       max(payment_date) AS last_payment_date, (total - sum(amount))::DECIMAL(22, 2) AS balance
FROM payments LEFT JOIN sales_orders USING (order_id) GROUP BY order_id, total
