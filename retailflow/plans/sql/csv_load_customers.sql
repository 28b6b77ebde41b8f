SELECT v[1]::BIGINT AS customer_id, v[2] AS first_name, v[3] AS last_name, v[4] AS email,
       v[5] AS phone, v[6] AS address, TIMESTAMPTZ '2025-09-30 00:00:00+00' AS created_at,
       NULL::TIMESTAMPTZ AS updated_at
FROM (${csv_loaded}) WHERE table_name = 'customers'
