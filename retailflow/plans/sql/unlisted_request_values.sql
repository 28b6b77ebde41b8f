SELECT if(kind = 'set_status', 'status', 'method') AS column_name,
       if(kind = 'set_status', status, method) AS given_value, count(*) AS request_count
FROM (${distinct_requests})
WHERE (kind = 'set_status' AND status NOTNULL AND listed_status ISNULL)
   OR (kind IN ('register_payment', 'pay_remainder') AND method NOTNULL AND listed_method ISNULL)
GROUP BY ALL
