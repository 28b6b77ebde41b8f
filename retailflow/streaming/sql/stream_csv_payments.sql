SELECT v[1]::BIGINT AS payment_id, v[2]::BIGINT AS order_id, v[3]::DATE AS payment_date,
       v[4]::DECIMAL(10, 2) AS amount, v[5] AS method, line_seq
FROM (${csv_loaded}) WHERE table_name = 'payments'
