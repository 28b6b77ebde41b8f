SELECT origin, order_ref, status, total, paid FROM (${served_orders})
