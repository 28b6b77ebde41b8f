-- The customer forms, each with its fault, if any, and the key by which its email is compared.
SELECT seq, kind, requested_at, person.email,
       lower(strip_accents(rtrim(person.email, ' '))) AS email_key,
       {first_name: person.first_name, last_name: person.last_name, phone: person.phone,
        address: person.address} AS details,
       CASE WHEN person.first_name IS NULL OR person.last_name IS NULL OR person.email IS NULL
                THEN 'missing_value'
            WHEN length(person.first_name) > 100 OR length(person.last_name) > 100
              OR length(person.email) > 150 OR length(person.phone) > 20
              OR length(person.address) > 200 THEN 'too_long'
       END AS fault
FROM (${distinct_requests}) WHERE kind IN ('add_customer', 'save_customer')
