SELECT *, record_count - rejected_count - orphan_count AS row_count
FROM (
    SELECT table_name, count(line_seq) AS record_count, count(rule) AS rejected_count,
           count(*) FILTER (line_seq IN (SELECT line_seq FROM (${csv_references}) WHERE broken))
               AS orphan_count
    FROM unnest(['suppliers', 'branches', 'employees', 'app_users', 'shipments']) targets(table_name)
    LEFT JOIN (${csv_verdicts}) USING (table_name)
    GROUP BY table_name
)
