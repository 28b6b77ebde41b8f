SELECT seq,
       row_number() OVER (ORDER BY seq) + (SELECT coalesce(max(payment_id), 0) FROM payments)
           AS payment_id,
       order_id, request_day AS payment_date, (total - r.amount)::DECIMAL(10, 2) AS amount,
       listed_method AS method
FROM (${distinct_requests}) r JOIN sales_orders USING (order_id)
WHERE kind = 'pay_remainder' AND listed_method IS NOT NULL AND abs(total - r.amount) < 100000000
