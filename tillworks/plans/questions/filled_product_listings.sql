SELECT p.*, filling_id, avg_daily_kg
FROM products p JOIN product_subtypes USING (store_id, product_code)
WHERE subtype = 'R'
