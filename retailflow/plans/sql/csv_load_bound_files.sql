SELECT l.table_name, l.file_name,
       bool_and(l.table_name IN (SELECT table_name FROM (${csv_field_rules}))) AS bound,
       count(*) AS line_count,
       if(bound, count(*) - count(v.line_seq), NULL) AS skipped_count,
       if(bound, count(v.line_seq) - count(rule), NULL) AS loaded_count,
       if(bound, count(rule), NULL) AS rejected_count,
       min(l.line_no) FILTER (rule IS NOT NULL) AS first_rejected_line
FROM import_lines l LEFT JOIN (${csv_verdicts}) v ON v.line_seq = l.line_seq
GROUP BY l.table_name, l.file_name
