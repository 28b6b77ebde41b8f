SELECT customer_id, first_name || ' ' || last_name AS customer,
       count(order_id) AS order_count, sum(total)::DECIMAL(22, 2) AS total
FROM customers LEFT JOIN sales_orders USING (customer_id)
GROUP BY ALL
