FROM purchase_lines JOIN purchases USING (purchase_id)
WHERE quantity > 0 AND purchase_date <= DATE '2025-09-30'
