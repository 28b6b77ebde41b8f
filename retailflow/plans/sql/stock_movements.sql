SELECT row_number() OVER (ORDER BY seq) AS movement_id, seq, book_id,
       CASE WHEN op = 'update' THEN if(stock_change > 0, 'entrada', 'salida')
            WHEN op = 'insert' THEN if(side = 'sale', 'salida', 'entrada')
            ELSE if(side = 'sale', 'entrada', 'salida')
       END AS kind,
       CASE op WHEN 'insert' THEN new_quantity WHEN 'delete' THEN old_quantity
           ELSE abs(stock_change)
       END AS quantity,
       changed_at AS moved_at
FROM (${distinct_changes}) WHERE sound AND (op <> 'update' OR stock_change <> 0)
