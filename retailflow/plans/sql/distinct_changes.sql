-- Each change once, with whether it is sound and what it would do to the stock.
SELECT DISTINCT ON (seq) *,
       side IN ('sale', 'purchase') AND op IN ('insert', 'update', 'delete')
           AND (op = 'insert' OR (old_quantity IS NOT NULL AND old_unit_price IS NOT NULL))
           AND (op = 'delete' OR (new_quantity IS NOT NULL AND new_unit_price IS NOT NULL)) AS sound,
       CASE op WHEN 'insert' THEN new_quantity WHEN 'delete' THEN -old_quantity::BIGINT
           ELSE new_quantity::BIGINT - old_quantity
       END * if(side = 'sale', -1, 1) AS stock_change
FROM line_changes
