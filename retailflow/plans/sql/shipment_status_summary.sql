WITH loaded AS (${csv_loaded})
SELECT o.v[4] AS order_status, coalesce(s.v[5], 'none') AS shipment_status,
       count(DISTINCT o.v[1]) AS order_count, count(s.line_seq) AS shipment_count,
       count(s.v[4]) AS dated_count, avg(s.v[4]::DATE - o.v[3]::DATE) AS mean_days_to_ship
FROM (FROM loaded WHERE table_name = 'sales_orders') o
LEFT JOIN (FROM loaded WHERE table_name = 'shipments') s ON s.v[2] = o.v[1]
GROUP BY ALL
