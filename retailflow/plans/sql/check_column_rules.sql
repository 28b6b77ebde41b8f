SELECT line_seq, table_name, column_name, fault AS rule,
       if(column_name = 'password', NULL, given) AS field_value
FROM (${csv_fields}) WHERE fault IS NOT NULL
