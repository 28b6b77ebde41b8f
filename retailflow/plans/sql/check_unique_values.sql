WITH fields AS (FROM (${csv_fields}) WHERE NOT malformed AND fault IS NULL)
SELECT line_seq, u.table_name, u.column_name, k.fitted::BIGINT AS row_id, u.given AS field_value,
       min(line_seq) OVER same_text AS first_line_seq,
       count(DISTINCT k.fitted) OVER same_text AS key_count
FROM fields u JOIN fields k USING (line_seq)
WHERE u.is_unique AND k.is_key
WINDOW same_text AS (PARTITION BY u.table_name, u.text_key)
QUALIFY key_count > 1
