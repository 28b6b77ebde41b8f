WITH judged AS (
    SELECT *, coalesce(fault, if(
        email_key IN (SELECT lower(strip_accents(rtrim(email, ' '))) FROM customers)
            OR row_number() OVER (PARTITION BY email_key, fault ORDER BY seq) > 1,
        'duplicate_email', 'accepted')) AS outcome
    FROM (${customer_forms}) WHERE kind = 'add_customer'
)
SELECT seq, outcome, email,
       if(outcome = 'accepted', row_number() OVER (PARTITION BY outcome ORDER BY seq), NULL)
           + (SELECT coalesce(max(customer_id), 0) FROM customers) AS customer_id,
       if(outcome = 'accepted', requested_at, NULL) AS created_at
FROM judged
