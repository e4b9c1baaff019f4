SELECT store_id, product_code, product_name
FROM product_docs
WHERE kind = 'R' AND filling.filling_name = 'Hortelán'
  AND (price_per_kg <= 3000 OR price_per_kg >= 6000) AND NOT isnan(price_per_kg)
