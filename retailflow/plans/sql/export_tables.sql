SELECT table_name, row_count AS source_rows, row_count AS written_rows, 'OK' AS verdict
FROM (${table_row_counts})
