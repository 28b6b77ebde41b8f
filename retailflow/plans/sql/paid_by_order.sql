SELECT order_id, sum(amount)::DECIMAL(22, 2) AS paid FROM payments GROUP BY ALL
