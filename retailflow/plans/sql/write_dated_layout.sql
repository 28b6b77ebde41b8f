SELECT 'sales_orders' AS table_name, year(order_date)::INT AS data_year, count(*) AS row_count,
       min(order_date) AS first_date, max(order_date) AS last_date,
       count(DISTINCT customer_id) AS parent_count, sum(total)::DECIMAL(22, 2) AS amount_sum
FROM sales_orders GROUP BY data_year
UNION ALL
SELECT 'payments', year(payment_date)::INT AS data_year, count(*), min(payment_date),
       max(payment_date), count(DISTINCT order_id), sum(amount)::DECIMAL(22, 2)
FROM payments GROUP BY data_year
