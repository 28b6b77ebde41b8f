-- Each request once, with its method and status in the listed spelling, or null if unlisted.
SELECT * EXCLUDE (plain_method, plain_status),
       if(plain_method IN ('tarjeta', 'transferencia', 'efectivo'), plain_method, NULL) AS listed_method,
       if(plain_status IN ('pendiente', 'enviado', 'entregado'), plain_status, NULL) AS listed_status,
       make_timestamp(epoch_us(requested_at))::DATE AS request_day
FROM (
    SELECT DISTINCT ON (seq) *,
           lower(strip_accents(rtrim(method, ' '))) AS plain_method,
           lower(strip_accents(rtrim(status, ' '))) AS plain_status
    FROM shop_requests
)
