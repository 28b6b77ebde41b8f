SELECT seq, customer_id,
       (SELECT coalesce(sum(total), 0) FROM sales_orders o WHERE o.customer_id = r.customer_id)
           ::DECIMAL(22, 2) AS total_spent
FROM (${distinct_requests}) r WHERE kind = 'create_order'
