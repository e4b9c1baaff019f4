SELECT DISTINCT purchase_id, customer_id, purchased_at
FROM purchases ANTI JOIN purchase_lines USING (purchase_id)
