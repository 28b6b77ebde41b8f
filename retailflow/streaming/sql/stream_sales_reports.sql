-- The four reports, read from the tables as the changes leave them.
WITH final_lines AS (
    SELECT line_id, header_id AS order_id, book_id, quantity, unit_price
    FROM (${merge_line_changes}) WHERE side = 'sale'
), final_orders AS (
    SELECT o.* REPLACE (coalesce(new_value, total) AS total)
    FROM sales_orders o LEFT JOIN (${change_effects}) ON table_name = 'sales_orders' AND row_id = order_id
)
FROM (
    WITH order_lines AS (FROM final_lines), sales_orders AS (FROM final_orders)
    SELECT 'sales_by_customer' AS report, customer_id::VARCHAR AS row_key, order_count,
           total_spent AS figure
    FROM (${sales_by_customer})
    UNION ALL SELECT 'monthly_sales', period, order_count, total_sales FROM (${monthly_sales})
    UNION ALL SELECT 'top_books', book_id::VARCHAR, NULL, units_sold::DECIMAL(22, 2) FROM (${top_books})
    UNION ALL SELECT 'sales_by_publisher', publisher, NULL, total_sales FROM (${sales_by_publisher})
)
