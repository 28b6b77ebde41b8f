SELECT order_id, o.status AS old_status, coalesce(arg_max(listed_status, seq), o.status) AS status,
       count(seq) AS request_count
FROM sales_orders o
LEFT JOIN (FROM (${distinct_requests}) WHERE kind = 'set_status' AND listed_status NOTNULL)
    USING (order_id)
GROUP BY order_id, o.status
