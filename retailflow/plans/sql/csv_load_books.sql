SELECT v[1]::BIGINT AS book_id, v[2] AS title, v[3]::SMALLINT AS publication_year,
       v[4]::DECIMAL(10, 2) AS price, v[5]::INT AS stock, v[6]::BIGINT AS publisher_id,
       NULL::BIGINT AS category_id
FROM (${csv_loaded}) WHERE table_name = 'books'
