SELECT order_id, order_date, status, total, customer_id, first_name || ' ' || last_name AS customer,
       line_id, quantity, unit_price, subtotal, book_id, title
FROM (${priced_order_lines})
JOIN sales_orders USING (order_id) JOIN customers USING (customer_id) JOIN books USING (book_id)
