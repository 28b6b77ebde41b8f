${trade_row_counts}
UNION ALL SELECT 'suppliers', count(*) FROM partners WHERE kind = 'supplier'
UNION ALL SELECT 'authors', count(*) FROM partners WHERE kind = 'author'
UNION ALL SELECT 'book_authors', count(*) FROM book_authors
UNION ALL SELECT 'shipments', count(*) FROM shipments
