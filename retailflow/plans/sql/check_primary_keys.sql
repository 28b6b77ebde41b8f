SELECT table_name, row_key, count(*) AS record_count, min(line_seq) AS first_line_seq,
       max(line_seq) AS last_line_seq
FROM (${csv_verdicts}) WHERE NOT malformed
GROUP BY table_name, row_key HAVING count(*) > 1 OR row_key = 'invalid'
