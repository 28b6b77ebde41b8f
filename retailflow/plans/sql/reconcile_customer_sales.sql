SELECT customer_id, count(*) AS order_count, sum(o.total)::DECIMAL(22, 2) AS report_total,
       coalesce(sum(line_sum), 0)::DECIMAL(22, 2) AS direct_total,
       if(report_total = direct_total, 'OK', 'FAIL') AS verdict
FROM sales_orders o JOIN (${order_line_sums}) USING (order_id) JOIN customers USING (customer_id)
GROUP BY customer_id
