-- One row per record and declared field, with its text, its value if that fits, and its fault.
WITH records AS (
    SELECT *, regexp_replace(content, '\r\z', '') || ',' AS closed,
           regexp_extract_all(closed, '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM import_lines WHERE line_no <> 1 AND closed <> ','
), texts AS (
    SELECT *,
           len(raw) > field_count OR NOT regexp_full_match(closed, '(("([^"]|"")*"|[^",]*),)+')
               AS malformed,
           CASE WHEN place > len(raw) THEN fallback
                WHEN prefix(raw[place], '"') THEN nullif(replace(raw[place][2:-2], '""', '"'), '\N')
                ELSE nullif(raw[place], '\N')
           END AS given
    FROM records JOIN (${csv_field_rules}) USING (table_name)
), converted AS (
    SELECT *, lower(strip_accents(rtrim(given, ' '))) AS text_key,
           if(regexp_full_match(given, '-?[0-9]+'), try_cast(given AS BIGINT), NULL) AS number,
           CASE WHEN type = 'id' THEN number::VARCHAR
                WHEN type = 'int' THEN try_cast(number AS INT)::VARCHAR
                WHEN type = 'year' THEN if(number = 0 OR number BETWEEN 1901 AND 2155, given, NULL)
                WHEN type = 'money' THEN if(regexp_full_match(given, '-?[0-9]+(\.[0-9]+)?'),
                                            try_cast(given AS DECIMAL(10, 2))::VARCHAR, NULL)
                WHEN type = 'date' THEN if(regexp_full_match(given, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}'),
                                           try_cast(given AS DATE)::VARCHAR, NULL)
                WHEN contains(type, '|') THEN if(text_key IN split(type, '|'), text_key, NULL)
                WHEN type = 'any' OR length(given) <= try_cast(type AS INT) THEN given
           END AS fitted
    FROM texts
)
SELECT line_seq, table_name, file_name, line_no, malformed, place, column_name, is_key, is_unique,
       place > len(raw) AS omitted, given, text_key, fitted,
       CASE WHEN malformed THEN NULL
            WHEN given IS NULL THEN if(optional, NULL, 'required')
            WHEN fitted IS NULL THEN if(contains(type, '|'), 'enum', 'type')
       END AS fault
FROM converted
