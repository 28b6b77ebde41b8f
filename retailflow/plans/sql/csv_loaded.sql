SELECT line_seq, table_name, v FROM (${csv_verdicts}) WHERE rule IS NULL
