SELECT CASE grouping(period, category_id, publisher_id)
           WHEN 0 THEN 'publisher' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'all'
       END AS grain,
       period, category_id, publisher_id, count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(subtotal), 0)::DECIMAL(22, 2) AS total_sales
FROM (${priced_order_lines}) JOIN books USING (book_id)
JOIN (SELECT order_id, strftime(order_date, '%Y-%m') AS period FROM sales_orders) USING (order_id)
GROUP BY ROLLUP (period, category_id, publisher_id)
