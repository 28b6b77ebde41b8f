WITH log AS (
    SELECT DISTINCT ON (seq) * FROM (
        FROM shop_requests
        UNION ALL BY NAME FROM linked_requests ANTI JOIN shop_requests USING (seq))
), forms AS (
    SELECT seq, kind, requested_at, person.email,
           lower(strip_accents(rtrim(person.email, ' '))) AS email_key
    FROM log
    WHERE kind IN ('add_customer', 'save_customer') AND length(person.email) <= 150
      AND length(person.first_name) <= 100 AND length(person.last_name) <= 100
      AND (length(person.phone) > 20 OR length(person.address) > 200) IS NOT TRUE
), holders AS (
    SELECT lower(strip_accents(rtrim(email, ' '))) AS email_key, min(customer_id) AS saved_id
    FROM customers GROUP BY ALL
), added AS (
    SELECT *, (SELECT coalesce(max(customer_id), 0) FROM customers)
                  + row_number() OVER (ORDER BY seq) AS saved_id
    FROM (SELECT DISTINCT ON (email_key) * FROM forms ORDER BY seq)
    ANTI JOIN holders USING (email_key)
), links AS (
    SELECT seq AS form, saved_id
    FROM forms JOIN (FROM holders UNION ALL SELECT email_key, saved_id FROM added) USING (email_key)
    WHERE kind = 'save_customer' OR seq IN (SELECT seq FROM added)
), named AS (
    FROM log LEFT JOIN links ON form = if(customer_seq < seq, customer_seq, NULL)
), remaining AS (
    FROM (SELECT customer_id AS saved_id, email, created_at FROM customers
          UNION ALL SELECT saved_id, email, requested_at FROM added)
    WHERE saved_id IN (SELECT customer_id FROM sales_orders) OR (saved_id IN (
        SELECT coalesce(customer_id, saved_id) FROM named WHERE kind = 'delete_customer'
    )) IS NOT TRUE
), renumbered AS (
    FROM (SELECT saved_id, email, row_number() OVER (ORDER BY created_at, saved_id) AS place
          FROM remaining)
    JOIN (SELECT saved_id AS new_id, row_number() OVER (ORDER BY saved_id) AS place FROM remaining)
    USING (place)
), judged AS (
    SELECT seq, saved_id, new_id, email,
           CASE WHEN customer_seq IS NULL OR order_date IS NULL OR book_id IS NULL
                  OR quantity IS NULL OR unit_price IS NULL THEN 'missing_value'
                WHEN new_id IS NULL THEN 'unknown_customer'
                WHEN book_id NOT IN (SELECT book_id FROM books) THEN 'unknown_book'
                ELSE 'accepted'
           END AS outcome
    FROM named LEFT JOIN renumbered USING (saved_id)
    WHERE kind = 'create_order' AND customer_id IS NULL
)
SELECT seq, outcome,
       if(outcome = 'accepted', row_number() OVER (PARTITION BY outcome ORDER BY seq), NULL)
           + (SELECT coalesce(max(order_id), 0) FROM sales_orders) AS order_id,
       saved_id, new_id AS customer_id, email
FROM judged
