SELECT * FROM products ORDER BY store_id, price_per_kg DESC NULLS LAST, product_code
