SELECT *, (quantity * unit_price)::DECIMAL(22, 2) AS subtotal FROM order_lines
