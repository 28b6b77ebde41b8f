SELECT view_name, row_count, coalesce(figure, 0)::DECIMAL(22, 2) AS control_sum
FROM (
    SELECT 'sales_by_customer' AS view_name, count(*) AS row_count, sum(total_spent) AS figure
    FROM (${sales_by_customer})
    UNION ALL SELECT 'book_stock', count(*), sum(stock)::BIGINT FROM (${book_stock})
    UNION ALL SELECT 'order_details', count(*), sum(subtotal) FROM (${order_details})
    UNION ALL SELECT 'monthly_sales', count(*), sum(total_sales) FROM (${monthly_sales})
    UNION ALL SELECT 'top_books', count(*), sum(units_sold)::BIGINT FROM (${top_books})
    UNION ALL SELECT 'sales_by_publisher', count(*), sum(total_sales) FROM (${sales_by_publisher})
)
