SELECT c.* REPLACE (if(product_code IS NULL, favorite_code, NULL) AS favorite_code)
FROM customer_docs c
LEFT JOIN (SELECT DISTINCT store_id, product_code FROM product_docs WHERE price_per_kg < 3000) p
    ON p.store_id = c.store_id AND product_code = favorite_code
