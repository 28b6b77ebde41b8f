SELECT customer_id, customer, order_count, coalesce(total, 0)::DECIMAL(22, 2) AS total_spent
FROM (${sales_by_customer_raw})
