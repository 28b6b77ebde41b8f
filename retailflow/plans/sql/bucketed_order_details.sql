SELECT * REPLACE (total::DECIMAL(22, 2) AS total) FROM (${order_details})
