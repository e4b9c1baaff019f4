SELECT * FROM products ANTI JOIN purchase_lines USING (store_id, product_code)
