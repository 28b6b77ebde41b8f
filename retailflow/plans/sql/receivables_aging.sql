WITH balances AS (
    SELECT customer_id, order_date, DATE '2025-09-30' - order_date AS age,
           total - (SELECT coalesce(sum(amount), 0) FROM payments p
                    WHERE p.order_id = o.order_id AND payment_date <= DATE '2025-09-30') AS due
    FROM sales_orders o
)
SELECT customer_id, first_name || ' ' || last_name AS customer, count(*) AS open_orders,
       min(order_date) AS oldest_date,
       sum(if(age <= 30, due, 0))::DECIMAL(22, 2) AS due_0_30,
       sum(if(age BETWEEN 31 AND 60, due, 0))::DECIMAL(22, 2) AS due_31_60,
       sum(if(age BETWEEN 61 AND 90, due, 0))::DECIMAL(22, 2) AS due_61_90,
       sum(if(age > 90, due, 0))::DECIMAL(22, 2) AS due_over_90,
       sum(due)::DECIMAL(22, 2) AS total_due
FROM balances LEFT JOIN customers USING (customer_id)
WHERE age >= 0 AND due > 0 GROUP BY ALL
