-- One row per record, with its values in `v` and the rule that rejects it, if any.
WITH checked AS (
    SELECT line_seq, table_name, file_name, line_no, malformed, list(fitted ORDER BY place) AS v,
           if(malformed, 'shape', arg_min(fault, place)) AS first_fault,
           arg_min(column_name, place) FILTER (fault IS NOT NULL) AS faulty_column,
           if(bool_or(is_key AND fitted IS NULL), 'invalid',
              string_agg(fitted, ',' ORDER BY place) FILTER (is_key)) AS row_key,
           max(text_key) FILTER (is_unique) AS unique_key,
           max(column_name) FILTER (is_unique) AS unique_column
    FROM (${csv_fields}) GROUP BY line_seq, table_name, file_name, line_no, malformed
), keyed AS (
    SELECT *, coalesce(first_fault, if(
        row_number() OVER (PARTITION BY table_name, first_fault, row_key ORDER BY line_seq) > 1,
        'key', NULL)) AS so_far
    FROM checked
)
SELECT line_seq, table_name, file_name, line_no, malformed, row_key, v,
       coalesce(so_far, if(unique_key IS NOT NULL AND
           row_number() OVER (PARTITION BY table_name, so_far, unique_key ORDER BY line_seq) > 1,
           'unique', NULL)) AS rule,
       if(rule = 'unique', unique_column, faulty_column) AS column_name
FROM keyed
