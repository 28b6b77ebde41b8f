WITH loaded AS (${csv_loaded})
SELECT a.v[1]::BIGINT AS author_id, a.v[2] || ' ' || a.v[3] AS author,
       count(DISTINCT b.v[1]) AS book_count, coalesce(sum(l.v[4]::INT), 0)::BIGINT AS units_sold,
       coalesce(sum(l.v[4]::INT * l.v[5]::DECIMAL(10, 2)), 0)::DECIMAL(22, 2) AS total_sales
FROM (FROM loaded WHERE table_name = 'authors') a
LEFT JOIN (FROM loaded WHERE table_name = 'book_authors') link ON link.v[2] = a.v[1]
LEFT JOIN (FROM loaded WHERE table_name = 'books') b ON b.v[1] = link.v[1]
LEFT JOIN (FROM loaded WHERE table_name = 'order_lines') l ON l.v[3] = b.v[1]
GROUP BY ALL
