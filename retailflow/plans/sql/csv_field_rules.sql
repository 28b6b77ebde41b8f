-- The fields of each target by position, written as name:type[:default]. A number is a text's
-- maximum length, a|b|c are listed values, ? allows null and ! marks the unique field.
WITH layouts(table_name, layout) AS (VALUES
    ('publishers', 'publisher_id:id name:150!'),
    ('authors', 'author_id:id first_name:100 last_name:100'),
    ('books', 'book_id:id title:200 publication_year:year? price:money:0 stock:int:0 publisher_id:id?'),
    ('customers', 'customer_id:id first_name:100 last_name:100 email:150! phone:20? address:200?'),
    ('book_authors', 'book_id:id author_id:id'),
    ('sales_orders', 'order_id:id customer_id:id order_date:date '
                     || 'status:pendiente|enviado|entregado:pendiente total:any?'),
    ('order_lines', 'line_id:id order_id:id book_id:id quantity:int unit_price:money'),
    ('payments', 'payment_id:id order_id:id payment_date:date amount:money '
                 || 'method:tarjeta|transferencia|efectivo'),
    ('suppliers', 'supplier_id:id name:150 contact:100?'),
    ('branches', 'branch_id:id name:100 address:200'),
    ('employees', 'employee_id:id first_name:100 last_name:100 branch_id:id'),
    ('app_users', 'user_id:id username:50! password:100 role:admin|vendedor|cliente'),
    ('shipments', 'shipment_id:id order_id:id address:200 ship_date:date? '
                  || 'status:preparando|enviado|entregado:preparando')
), fields AS (
    SELECT table_name, len(split(layout, ' ')) AS field_count,
           generate_subscripts(split(layout, ' '), 1) AS place,
           split(unnest(split(layout, ' ')), ':') AS parts
    FROM layouts
)
SELECT table_name, field_count, place, parts[1] AS column_name, rtrim(parts[2], '?!') AS type,
       suffix(parts[2], '?') AS optional, suffix(parts[2], '!') AS is_unique,
       place <= if(table_name = 'book_authors', 2, 1) AS is_key, parts[3] AS fallback
FROM fields
