WITH RECURSIVE contacts AS (
    SELECT customer_id, 'phone' AS kind, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM customers
    UNION ALL SELECT customer_id, 'address', lower(strip_accents(rtrim(address, ' '))) FROM customers
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM contacts a JOIN contacts b USING (kind, contact) WHERE contact <> ''
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM customers
    UNION SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (sum(total_spent) OVER (PARTITION BY group_id))::DECIMAL(22, 2) AS group_spent
FROM (SELECT customer_id, min(reached) AS group_id FROM reach GROUP BY ALL)
JOIN (${sales_by_customer}) USING (customer_id)
