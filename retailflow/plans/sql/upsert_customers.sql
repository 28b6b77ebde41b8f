WITH forms AS (FROM (${customer_forms}) WHERE kind = 'save_customer' AND fault IS NULL),
stored AS (
    SELECT customer_id, email, lower(strip_accents(rtrim(email, ' '))) AS email_key,
           {first_name: first_name, last_name: last_name, phone: phone, address: address} AS details,
           created_at, updated_at
    FROM customers
), everyone AS (
    FROM stored
    UNION ALL
    SELECT row_number() OVER (ORDER BY seq) + (SELECT coalesce(max(customer_id), 0) FROM customers),
           email, email_key, details, requested_at, NULL
    FROM (SELECT DISTINCT ON (email_key) * FROM forms ORDER BY seq) ANTI JOIN stored USING (email_key)
), saves AS (
    SELECT customer_id, seq, requested_at, f.details,
           f.details IS DISTINCT FROM
               coalesce(lag(f.details) OVER (PARTITION BY customer_id ORDER BY seq), c.details) AS changes
    FROM forms f
    JOIN (SELECT DISTINCT ON (email_key) * FROM everyone ORDER BY customer_id) c USING (email_key)
), merged AS (
    SELECT customer_id, coalesce(last_details, details) AS d, email, created_at,
           coalesce(changed_at, updated_at) AS updated_at
    FROM everyone LEFT JOIN (
        SELECT customer_id, arg_max(details, seq) AS last_details,
               arg_max(requested_at, seq) FILTER (changes) AS changed_at
        FROM saves GROUP BY ALL
    ) USING (customer_id)
)
SELECT customer_id, d.first_name, d.last_name, email, d.phone, d.address, created_at, updated_at
FROM merged
