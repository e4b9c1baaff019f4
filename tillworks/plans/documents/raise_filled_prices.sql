SELECT * REPLACE (if(kind = 'R', coalesce(price_per_kg, 0) + 500, price_per_kg) AS price_per_kg)
FROM product_docs
