SELECT line_seq, table_name, file_name, line_no, rule, column_name
FROM (${csv_verdicts}) WHERE rule IS NOT NULL
