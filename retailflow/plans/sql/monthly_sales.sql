SELECT strftime(order_date, '%Y-%m') AS period, count(*) AS order_count,
       sum(total)::DECIMAL(22, 2) AS total_sales
FROM sales_orders GROUP BY ALL ORDER BY period
