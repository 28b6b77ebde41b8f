-- The accounting export has its fields where the usual files have fields of the same types.
WITH records AS (
    SELECT line_seq, table_name, list(fitted ORDER BY place) AS v, max(text_key) FILTER (is_unique) AS email,
           max(given) FILTER (place = 6) AS street, bool_or(place = 4 AND omitted) AS lacks_net,
           bool_or(malformed OR (fault IS NOT NULL AND place <> 5 AND column_name <> 'address')) AS faulty
    FROM (${csv_fields}) WHERE table_name IN ('customers', 'books') GROUP BY line_seq, table_name
), computed AS (
    SELECT *, table_name = 'books' AS is_book, if(is_book, NULL, v[2] || ', ' || street) AS address,
           try_cast(round(if(is_book, v[4], NULL)::DECIMAL(10, 2) * 1.21, 2) AS DECIMAL(10, 2)) AS price
    FROM records WHERE NOT faulty
), keyed AS (
    FROM computed
    WHERE if(is_book, price IS NOT NULL AND NOT lacks_net, (length(address) > 200) IS NOT TRUE)
    QUALIFY row_number() OVER (PARTITION BY table_name, v[1] ORDER BY line_seq) = 1
), kept AS (
    FROM keyed QUALIFY is_book OR row_number() OVER (PARTITION BY email ORDER BY line_seq) = 1
)
SELECT line_seq, table_name, is_book IS NOT NULL AS loaded, kept.v[1]::BIGINT AS row_id,
       if(is_book, NULL, kept.v[3]) AS first_name, if(is_book, NULL, kept.v[2]) AS last_name,
       NULL::VARCHAR AS phone, address, price, if(is_book, 0, NULL) AS stock
FROM records LEFT JOIN kept USING (line_seq, table_name)
