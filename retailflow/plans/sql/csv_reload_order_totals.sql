WITH loaded AS (${csv_loaded})
SELECT o.v[1]::BIGINT AS order_id, o.v[2]::BIGINT AS customer_id, o.v[3]::DATE AS order_date,
       o.v[4] AS status, coalesce(worth, 0)::DECIMAL(22, 2) AS total, worth::DECIMAL(22, 2) AS line_sum
FROM (FROM loaded WHERE table_name = 'sales_orders') o
LEFT JOIN (
    SELECT v[2] AS id, sum(v[4]::INT * v[5]::DECIMAL(10, 2)) AS worth
    FROM loaded WHERE table_name = 'order_lines' GROUP BY ALL
) ON id = o.v[1]
ORDER BY order_id
