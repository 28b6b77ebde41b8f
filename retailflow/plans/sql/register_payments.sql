WITH requests AS (FROM (${judged_order_requests}) WHERE kind = 'register_payment' AND order_seq IS NULL)
SELECT seq, outcome, order_id, amount,
       row_number() OVER (ORDER BY seq) + (SELECT coalesce(max(payment_id), 0) FROM payments)
           AS payment_id,
       request_day AS payment_date, listed_method AS method,
       (balance - sum(amount) OVER (PARTITION BY order_id ORDER BY seq))::DECIMAL(22, 2)
           AS balance_after
FROM requests JOIN (${reconcile_payments}) USING (order_id)
WHERE outcome = 'accepted'
UNION ALL BY NAME
SELECT seq, outcome, order_id, amount FROM requests WHERE outcome <> 'accepted'
