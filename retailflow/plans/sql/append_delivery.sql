WITH offered AS (
    SELECT line_seq, lower(strip_accents(rtrim(v[4], ' ')))
                         IN (SELECT lower(strip_accents(rtrim(email, ' '))) FROM customers) AS taken
    FROM (${csv_loaded}) WHERE table_name = 'customers'
)
SELECT line_seq,
       if(taken, NULL, row_number() OVER (PARTITION BY taken ORDER BY line_seq))
           + (SELECT coalesce(max(customer_id), 0) FROM customers) AS row_id,
       if(taken, 'unique', NULL) AS rule, if(taken, 'email', NULL) AS column_name
FROM offered
