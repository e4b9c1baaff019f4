SELECT doc_id, store_id, favorite_code
FROM customer_docs c
WHERE EXISTS (FROM product_docs p
              WHERE p.store_id = c.store_id AND product_code = favorite_code AND price_per_kg < 3000)
