SELECT order_id, customer_id, order_date FROM sales_orders
WHERE order_date >= DATE '2025-09-30' - 30
  AND customer_id IN (SELECT customer_id FROM shop_requests WHERE kind = 'create_order')
