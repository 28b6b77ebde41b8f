SELECT arg_min(name, publisher_id) AS publisher, sum(subtotal)::DECIMAL(22, 2) AS total_sales
FROM (${priced_order_lines}) JOIN books USING (book_id) JOIN publishers USING (publisher_id)
GROUP BY lower(strip_accents(rtrim(name, ' '))) ORDER BY total_sales DESC
