SELECT customer_id, c.store_id, if(product_code IS NULL, favorite_code, NULL) AS favorite_code,
       product_code IS NOT NULL AS cleared
FROM store_customers c
LEFT JOIN (SELECT * FROM products WHERE price_per_kg < 3000) p
    ON p.store_id = c.store_id AND product_code = favorite_code
