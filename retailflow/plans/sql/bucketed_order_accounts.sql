SELECT accounts.* REPLACE (accounts.total::DECIMAL(22, 2) AS total), line_sum
FROM (${reconcile_payments}) accounts JOIN (${order_line_sums}) USING (order_id)
